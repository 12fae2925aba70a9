"""CLI entry point for `python -m salesmart`, and the application file for `spark-submit`."""

from salesmart.cli import main

main()
