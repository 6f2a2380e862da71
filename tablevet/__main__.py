"""Entry point for ``python -m tablevet``."""

import sys

from tablevet.cli import main

if __name__ == "__main__":
    sys.exit(main())
