"""Entry point for `python -m platelake` and for spark-submit."""

import sys

from platelake.cli import main

sys.exit(main())
