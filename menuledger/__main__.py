"""Entry point for ``python -m menuledger`` and ``spark-submit``."""

import sys

from menuledger.cli import main

sys.exit(main())
