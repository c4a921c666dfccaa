"""Entry point for ``python -m tickyard`` and for ``spark-submit``."""

import sys

from tickyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
