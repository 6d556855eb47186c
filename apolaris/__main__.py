"""Entry point for ``python -m apolaris`` and ``spark-submit``."""

import sys

from apolaris.cli import main

if __name__ == "__main__":
    sys.exit(main())
