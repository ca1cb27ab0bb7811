"""Command line: ``python -m ledgerwatch.llm JOB DATA_DIR [options]``."""

from ledgerwatch.cli import main
from ledgerwatch.llm import jobs
from ledgerwatch.plans.catalog import discover_jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(jobs)))
