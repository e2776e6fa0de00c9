"""Entry point for ``python -m litsieve`` and ``spark-submit``."""

from litsieve.cli import main

main()
