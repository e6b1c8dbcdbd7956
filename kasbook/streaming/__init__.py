"""Incremental and streaming jobs: stored tables kept current batch after batch."""
