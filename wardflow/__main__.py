"""Entry point for `python -m wardflow` and `spark-submit`."""

import sys

from wardflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
