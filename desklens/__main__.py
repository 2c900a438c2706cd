"""CLI entry point for ``python -m desklens`` and ``spark-submit``."""

import sys

from desklens.cli import main

if __name__ == "__main__":
    sys.exit(main())
