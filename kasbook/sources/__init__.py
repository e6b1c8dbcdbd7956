"""Readers of the source tables and the incremental journal reader."""
