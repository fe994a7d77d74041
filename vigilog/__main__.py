"""CLI entry point for ``python -m vigilog`` and spark-submit."""

import sys

from vigilog.cli import main

if __name__ == "__main__":
    sys.exit(main())
