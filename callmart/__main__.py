"""Entry point for ``python -m callmart``."""

import sys

from callmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
