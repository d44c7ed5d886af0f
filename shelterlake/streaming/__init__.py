"""Structured Streaming jobs that process snapshots as they arrive and resume from checkpoints."""
