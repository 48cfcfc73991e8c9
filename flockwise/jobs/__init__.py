"""End-to-end batch jobs that read and write files. Each is a subcommand of ``python -m flockwise``."""
