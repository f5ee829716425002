"""Entry point for ``python -m commentlens`` and ``spark-submit``."""

from commentlens.cli import main

main()
