"""Incremental batch jobs that persist state in a directory so they can be stopped, rerun and resumed with new data."""
