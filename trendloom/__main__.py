"""CLI entry point for ``python -m trendloom``."""

from trendloom.cli import main

main()
