"""Entry point for ``python -m barframe`` and ``spark-submit``."""

from barframe.cli import main

main()
