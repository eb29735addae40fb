"""Entry point for ``python -m tracklace`` and ``spark-submit``."""

import sys

from tracklace.cli import main

if __name__ == "__main__":
    sys.exit(main())
