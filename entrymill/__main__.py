"""Entry point for `python -m entrymill`."""

import sys

from entrymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
