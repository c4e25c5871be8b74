"""Run one corpus job on a folder of tables, and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from furrow.cli import discover_jobs
from furrow.llm import queries
from furrow.llm.batches import SMALL_BATCH_CONF
from furrow.session import create_session
from furrow.workspace import save_table, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(prog="furrow.llm", description=__doc__)
    parser.add_argument("job", choices=list(jobs))
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="folder for 'result'")
    options = parser.parse_args(argv)

    spark = create_session(settings=SMALL_BATCH_CONF)
    with scratch_scope(spark):
        save_table(jobs[options.job](spark, options.tables), options.output, "result")


if __name__ == "__main__":
    main()
