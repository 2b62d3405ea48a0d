"""Entry point for `python -m cardsift` and for spark-submit."""

import sys

from cardsift.cli import main

sys.exit(main())
