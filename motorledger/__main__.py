"""CLI entry point for ``python -m motorledger`` and ``spark-submit``."""

import sys

from motorledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
