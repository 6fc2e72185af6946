"""CLI entry point. Run with `python -m fleetmart` or pass this file to spark-submit."""

import sys

from fleetmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
