"""CLI entry point for the training-data jobs: ``python -m pagetrail.llm run JOB DATA_DIR``."""

import sys

from pagetrail.__main__ import main
from pagetrail.llm import jobs

if __name__ == "__main__":
    sys.exit(main(areas=[jobs]))
