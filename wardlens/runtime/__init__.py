"""Cluster runtime utilities: shared directories, intermediate tables and concurrent actions."""
