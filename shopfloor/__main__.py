"""Entry point for ``python -m shopfloor`` and ``spark-submit``."""

import sys

from shopfloor.cli import main

if __name__ == "__main__":
    sys.exit(main())
