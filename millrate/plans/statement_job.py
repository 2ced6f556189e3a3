"""Command line for the statement job.

    python -m millrate.plans.statement_job <addresses> <totals> <output> <join type>

The join type is checked (only ``inner``, in any case) before Spark starts;
any other number of arguments fails the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from millrate.operators.joins import check_join_type

USAGE = "usage: python -m millrate.plans.statement_job <addresses> <totals> <output> <join type>"


def main(argv: Sequence[str]) -> int:
    args = list(argv)
    if len(args) != 4:
        print(USAGE, file=sys.stderr)
        return 2
    check_join_type(args[3])
    from pyspark.sql import SparkSession

    from millrate.plans.text_jobs import run_statement_job

    spark = SparkSession.builder.appName("statement-job").getOrCreate()
    run_statement_job(spark, args[0], args[1], args[2], args[3])
    return 0


def _console() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
