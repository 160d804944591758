"""Entry point for `python -m ludomine` and for `spark-submit`."""

import sys

from ludomine.cli import main

if __name__ == "__main__":
    sys.exit(main())
