"""CLI entry point. Run ``python -m tickloom`` or pass this file to ``spark-submit``."""

import sys

from tickloom.cli import main

sys.exit(main())
