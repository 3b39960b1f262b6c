"""Entry point for ``python -m rampline`` and for spark-submit."""

import sys

from rampline.cli import main

if __name__ == "__main__":
    sys.exit(main())
