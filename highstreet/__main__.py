"""CLI entry point for ``python -m highstreet`` and ``spark-submit``."""

from highstreet.cli import main

if __name__ == "__main__":
    main()
