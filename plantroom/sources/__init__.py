"""Readers, writers and table storage layout."""
