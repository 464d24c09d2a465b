"""CLI entry point for ``python -m wardlens`` and ``spark-submit``."""

from wardlens.cli import main

if __name__ == "__main__":
    main()
