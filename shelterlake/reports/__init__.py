"""Read-only reports over the warehouse and over the raw snapshots."""
