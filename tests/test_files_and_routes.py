"""File-name patterns, and the three routes agreeing on clean files."""

from __future__ import annotations

import tempfile
import uuid
from hypothesis import strategies as st

from millrate.functions.parsing import glob_prefix, glob_regex


def test_glob_patterns():
    import re

    def match(pattern, name):
        return re.match(glob_regex(pattern), name) is not None

    assert match("201*.csv", "2014.csv") and match("201*.csv", "2014-02.csv") and not match("201*.csv", "2009.csv")
    assert match("20?4.csv", "2014.csv") and not match("20?4.csv", "20144.csv")
    assert match("{2014,2015}.csv", "2015.csv") and not match("{2014,2015}.csv", "2016.csv")
    assert match("201[45].csv", "2015.csv") and not match("201[!45].csv", "2015.csv")
    assert match("totals/run-1/*/*", "totals/run-1/p00/part-r-00000")
    assert match("a.b", "a.b") and not match("a.b", "axb")
    assert glob_prefix("totals/run-1/*/*") == "totals/run-1/" and glob_prefix("*") == ""


folio = st.sampled_from(["000000000001", "000000000002", "000000000003", "100000000004"])
amount = st.integers(min_value=-5000, max_value=5000000).map(lambda c: f"{c / 100:.2f}")
street = st.sampled_from(["ELM ST", "OAK AVE", "PINE RD"])
