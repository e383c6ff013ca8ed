"""Entry point for ``python -m tabwright`` and ``spark-submit``."""

import sys

from tabwright.cli import main

sys.exit(main())
