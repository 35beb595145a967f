"""Run with ``python -m meristem`` or ``spark-submit``."""

import sys

from meristem.cli import main

if __name__ == "__main__":
    sys.exit(main())
