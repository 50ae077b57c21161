"""CLI entry point for ``python -m shelfcast`` and ``spark-submit``."""

import sys

from shelfcast.cli import main

sys.exit(main())
