"""CLI entry point for ``python -m jazida`` and ``spark-submit``."""

import sys

from jazida.cli import main

if __name__ == "__main__":
    sys.exit(main())
