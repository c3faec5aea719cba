"""CLI entry point for ``python -m kpiwatch`` and ``spark-submit kpiwatch/__main__.py``."""

from kpiwatch.cli import main

if __name__ == "__main__":
    main()
