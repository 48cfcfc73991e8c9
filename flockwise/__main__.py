"""Entry point for ``python -m flockwise`` and ``spark-submit flockwise/__main__.py``."""

from flockwise.cli import main

if __name__ == "__main__":
    main()
