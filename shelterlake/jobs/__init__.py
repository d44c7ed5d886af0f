"""Batch jobs that move data through the raw, curated and warehouse layers."""
