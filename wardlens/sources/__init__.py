"""Readers for the input tables, report directories and decimal-comma CSV files."""
