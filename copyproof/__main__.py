"""Entry point for ``python -m copyproof`` and for spark-submit."""

import sys

from copyproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
