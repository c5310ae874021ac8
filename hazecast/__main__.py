"""CLI entry point. Run ``python -m hazecast``, or pass this file to ``spark-submit``."""

import sys

from hazecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
