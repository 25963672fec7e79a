"""Entry point for ``python -m sentimill`` and for ``spark-submit``."""

import sys

from sentimill.cli import main

if __name__ == "__main__":
    sys.exit(main())
