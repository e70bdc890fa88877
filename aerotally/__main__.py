"""CLI entry point for ``python -m aerotally`` and ``spark-submit``."""

from aerotally.cli import main

if __name__ == "__main__":
    main()
