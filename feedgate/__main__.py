"""CLI entry point: `python -m feedgate --help`."""

import sys

from feedgate.cli import main

sys.exit(main())
