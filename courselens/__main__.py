"""CLI entry point for ``python -m courselens`` and ``spark-submit``."""

import sys

from courselens.cli import main

if __name__ == "__main__":
    sys.exit(main())
