"""Entry point for ``python -m vitalake``."""

import sys

from vitalake.cli import main

if __name__ == "__main__":
    sys.exit(main())
