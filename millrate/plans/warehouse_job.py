"""Command line for the warehouse job.

    python -m millrate.plans.warehouse_job <database> <database folder> <tax files> <address files>

Creates the database and its ``tax`` and ``address`` tables if absent,
overwrite-loads both from the named files, and prints the statement.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

USAGE = "usage: python -m millrate.plans.warehouse_job <database> <database folder> <tax files> <address files>"


def main(argv: Sequence[str]) -> int:
    args = list(argv)
    if len(args) != 4:
        print(USAGE, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from millrate.plans.warehouse import run_warehouse_job

    spark = SparkSession.builder.appName("warehouse-job").getOrCreate()
    run_warehouse_job(spark, args[0], args[1], args[2], args[3]).show(truncate=False)
    return 0


def _console() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
