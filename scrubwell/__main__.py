"""Entry point for ``python -m scrubwell`` and for ``spark-submit``."""

import sys

from scrubwell.cli import main

if __name__ == "__main__":
    sys.exit(main())
