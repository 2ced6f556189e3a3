"""Command line for the totals job.

    python -m millrate.plans.totals_job <input> <output>

``input`` is a roll file, folder or glob; ``output`` a folder that must not
exist yet.  Any other number of arguments fails before Spark starts.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

USAGE = "usage: python -m millrate.plans.totals_job <input> <output>"


def main(argv: Sequence[str]) -> int:
    args = list(argv)
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from millrate.plans.text_jobs import run_totals_job

    spark = SparkSession.builder.appName("totals-job").getOrCreate()
    run_totals_job(spark, args[0], args[1])
    return 0


def _console() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
