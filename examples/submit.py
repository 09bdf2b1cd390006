"""Script entry point for the CLI, since ``spark-submit`` cannot run a module."""

import sys

from landfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
