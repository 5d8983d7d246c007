"""CLI entry point for ``python -m grandstand`` and ``spark-submit``."""

from grandstand.cli import main

main()
