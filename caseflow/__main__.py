"""CLI entry point. Run with ``python -m caseflow`` or pass this file to ``spark-submit``."""

import sys

from caseflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
