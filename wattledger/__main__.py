"""Entry point for ``python -m wattledger`` and ``spark-submit``."""

from wattledger.cli import main

main()
