"""Run a corpus job from the command line."""

import sys

from tabwright.cli import find_jobs, main
from tabwright.llm import jobs

sys.exit(main(jobs=find_jobs(jobs)))
