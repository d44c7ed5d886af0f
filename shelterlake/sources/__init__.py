"""Readers and writers for CSV snapshots, curated folders, table stores and databases."""
