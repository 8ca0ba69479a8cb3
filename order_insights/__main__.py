"""Entry point for ``python -m order_insights`` and ``spark-submit``."""

import sys

from order_insights.cli import main

sys.exit(main())
