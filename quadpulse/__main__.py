"""Entry point for `python -m quadpulse` and spark-submit."""

import sys

from quadpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
