"""Structured Streaming jobs. Each stores its tables and checkpoint in one directory and provides exactly-once
processing across restarts."""
