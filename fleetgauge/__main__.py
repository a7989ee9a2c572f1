"""CLI entry point for ``python -m fleetgauge`` and ``spark-submit``."""

from fleetgauge.cli import main

main()
