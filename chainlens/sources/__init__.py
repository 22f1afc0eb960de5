"""Readers, writers and importers of the landed and stored datasets."""
