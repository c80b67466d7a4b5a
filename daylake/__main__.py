"""CLI entry point for ``python -m daylake`` and spark-submit."""

import sys

from daylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
