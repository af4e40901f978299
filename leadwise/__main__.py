"""CLI entry point for `python -m leadwise` and `spark-submit leadwise/__main__.py`."""

import sys

from leadwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
