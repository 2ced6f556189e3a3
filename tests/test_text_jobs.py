"""Text sinks and the file jobs, on files the tests write."""

from __future__ import annotations

import glob
import os
import random

import pytest

from millrate.plans import postal_report_job, statement_job, totals_job, warehouse_job

# Roll lines made up for the test.
TAX_LINES = [
    "000-000-001,STRATA,000000000112,00000000,RM-4,Multi,LMP1,100000,2011,1000",
    "000-000-002,STRATA,000000000112,00000000,RM-4,Multi,LMP1,100000,2012,2000",
    "000-000-003,STRATA,000000000150,00000000,RM-4,Multi,LMP1,100000,2011,0",
    "000-000-004,LAND,000000000150,00000000,RM-4,Multi,LMP1,100000,2011,0.0",
    "000-000-005,LAND,000000000099,00000000,RM-4,Multi,LMP1,100000,2011,10000000",
]


def _part_lines(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as f:
            lines += f.read().split("\n")[:-1]
    return lines


def test_command_lines_check_arguments_before_running(capsys):
    assert totals_job.main(["only-one"]) == 2
    assert totals_job.main(["a", "b", "c"]) == 2
    assert statement_job.main(["a", "b", "c"]) == 2
    assert postal_report_job.main(["a"]) == 2
    assert warehouse_job.main(["a", "b"]) == 2
    assert "usage" in capsys.readouterr().err
    with pytest.raises(ValueError):
        statement_job.main(["a", "b", "c", "left"])
