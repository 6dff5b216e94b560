"""CLI entry point for ``python -m aerostrata`` and ``spark-submit``."""

import sys

from aerostrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
