"""Entry point for ``python -m ordermason`` and ``spark-submit``."""

import sys

from ordermason.cli import main

if __name__ == "__main__":
    sys.exit(main())
