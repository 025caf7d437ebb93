"""CLI entry point for the corpus jobs: ``python -m parcelwise.llm JOB --source DIR [--output DIR]``."""

from parcelwise.cli import main
from parcelwise.llm.jobs import JOBS

main(jobs=JOBS)
