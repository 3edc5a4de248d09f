"""Clustering of entities into pressure profiles, and evaluation of cluster quality."""
