"""CLI entry point for ``python -m strongroom`` and ``spark-submit``."""

import sys

from strongroom.cli import main

if __name__ == "__main__":
    sys.exit(main())
