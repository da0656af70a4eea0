"""Run a corpus job: ``python -m shopfloor.llm token_counts /data/corpus --output /data/counts``."""

import sys

from shopfloor.cli import main
from shopfloor.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(actions=JOBS))
