"""Readers, writers and state storage for incremental jobs."""
