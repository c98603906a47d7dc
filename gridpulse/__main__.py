"""Entry point for ``python -m gridpulse`` and ``spark-submit``."""

import sys

from gridpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
