"""Entry point for `python -m isotherm` and for spark-submit."""

from isotherm.cli import main

main()
