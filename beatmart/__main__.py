"""CLI entry point for ``python -m beatmart`` and ``spark-submit``."""

import sys

from beatmart.cli import main

sys.exit(main())
