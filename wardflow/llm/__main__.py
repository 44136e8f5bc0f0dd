"""CLI entry point for the text jobs: `python -m wardflow.llm <job> <input folder> [options]`."""

import sys

from wardflow.cli import main
from wardflow.llm import jobs

if __name__ == "__main__":
    sys.exit(main(only=jobs))
