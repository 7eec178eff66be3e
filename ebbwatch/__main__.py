"""CLI entry point for ``python -m ebbwatch`` and ``spark-submit``."""

import sys

from ebbwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
