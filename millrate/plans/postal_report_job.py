"""Command line for the postal-code report.

    python -m millrate.plans.postal_report_job <tax files> <address files> <output>

Reads roll and address text leniently, joins per-folio totals to addresses
keeping both keys, sorts by postal code and writes comma text, replacing
what ``output`` held before.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

USAGE = "usage: python -m millrate.plans.postal_report_job <tax files> <address files> <output>"


def main(argv: Sequence[str]) -> int:
    args = list(argv)
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from millrate.plans.text_jobs import run_postal_report_job

    spark = SparkSession.builder.appName("postal-report-job").getOrCreate()
    run_postal_report_job(spark, args[0], args[1], args[2])
    return 0


def _console() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
