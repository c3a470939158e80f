"""Entry point for ``python -m reviewlytics`` and ``spark-submit``."""

import sys

from reviewlytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
