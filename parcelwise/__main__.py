"""CLI entry point for ``python -m parcelwise`` and ``spark-submit``."""

from parcelwise.cli import main

main()
