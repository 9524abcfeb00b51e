"""Entry point for ``python -m rowsmith`` and ``spark-submit``."""

import sys

from rowsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
