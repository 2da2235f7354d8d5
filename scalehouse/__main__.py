"""Entry point for ``python -m scalehouse`` and ``spark-submit``."""

import sys

from scalehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
