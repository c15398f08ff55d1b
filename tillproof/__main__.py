"""Entry point for ``python -m tillproof`` and ``spark-submit``."""

import sys

from tillproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
