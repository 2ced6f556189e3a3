"""Column expressions that read delimited roll text.

Every rule is written once, as a Spark SQL expression over the SQL text of an
input column.  DataFrame code wraps the text with ``F.expr``; catalog views
embed it in ``CREATE VIEW``.  Both therefore read a line identically, and all
of it stays inside whole-stage code generation (no Python per row).

Three readings ("dialects") of the same bytes are supported:

* ``lenient``: an empty field is NULL, ``\\N`` is literal text, a number
  that does not parse is NULL, short lines are padded with NULL.
* ``warehouse``: an empty field stays ``''``, exactly ``\\N`` is NULL,
  numbers as in ``lenient``.
* ``strict``: trailing empty fields are dropped, a short line or a
  non-numeric amount makes the line bad; bad lines fail the read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# An integer, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"
# A double as the JVM prints it: plain or scientific, or NaN / Infinity.
JVM_DOUBLE_PATTERN = r"^([+-]?(?:NaN|Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))$"
# The marker a text table writes for NULL.
NULL_MARKER = "\\N"


def sql_string(value: str) -> str:
    """Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_cr_sql(x: str) -> str:
    """Remove one trailing carriage return."""
    return (
        f"(CASE WHEN endswith({x}, {sql_string(chr(13))}) "
        f"THEN substring({x}, 1, length({x}) - 1) ELSE {x} END)"
    )


def fields_sql(x: str, sep: str = ",") -> str:
    """Split at every delimiter, keeping empty fields (no quoting)."""
    return f"split({x}, {sql_string(re.escape(sep))}, -1)"


def strict_fields_sql(x: str, sep: str = ",") -> str:
    """Split at every delimiter and drop trailing empty fields."""
    trailing = re.escape(sep) + "+\\z"
    return f"split(regexp_replace({x}, {sql_string(trailing)}, ''), {sql_string(re.escape(sep))}, -1)"


def whitespace_fields_sql(x: str) -> str:
    """Split at every single white-space character."""
    return f"split({x}, {sql_string(chr(92) + 's')}, -1)"


def field_sql(arr: str, i: int) -> str:
    """Field ``i`` (0-based) of a split line; NULL when the line is shorter."""
    return f"get({arr}, {i})"


def decimal_sql(x: str) -> str:
    """Decimal or scientific number with optional surrounding white space; else NULL."""
    return f"try_cast(nullif(regexp_extract({x}, {sql_string(DECIMAL_PATTERN)}, 1), '') AS DOUBLE)"


def integer_sql(x: str) -> str:
    """Integer with optional surrounding white space; else (or on overflow) NULL."""
    return f"try_cast(nullif(regexp_extract({x}, {sql_string(INTEGER_PATTERN)}, 1), '') AS INT)"


def is_decimal_sql(x: str) -> str:
    return f"coalesce({x} RLIKE {sql_string(DECIMAL_PATTERN)}, false)"


def jvm_double_sql(x: str) -> str:
    """A double in the form the JVM prints (``1.0E7``, ``NaN``); else NULL."""
    return f"try_cast(nullif(regexp_extract({x}, {sql_string(JVM_DOUBLE_PATTERN)}, 1), '') AS DOUBLE)"


def is_jvm_double_sql(x: str) -> str:
    return f"coalesce({x} RLIKE {sql_string(JVM_DOUBLE_PATTERN)}, false)"


def lenient_text_sql(x: str) -> str:
    """Lenient text field: empty is NULL, anything else verbatim."""
    return f"nullif({x}, '')"


def warehouse_text_sql(x: str) -> str:
    """Warehouse text field: exactly the NULL marker is NULL, ``''`` kept."""
    return f"(CASE WHEN {x} = {sql_string(NULL_MARKER)} THEN NULL ELSE {x} END)"


def glob_regex(pattern: str) -> str:
    """Regular expression for a file-name glob: ``*`` any run, ``?`` one character.

    ``[...]`` classes and ``{a,b}`` alternatives are also understood, as in
    Spark's path globs.
    """
    out = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                alts = pattern[i + 1 : j].split(",")
                out.append("(?:" + "|".join(glob_regex(a)[1:-1] for a in alts) + ")")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def glob_prefix(pattern: str) -> str:
    """The literal text before the first wildcard, for scan-level pruning."""
    m = re.search(r"[*?\[{]", pattern)
    return pattern if m is None else pattern[: m.start()]


def file_selected(name: Column, pattern: str | None = None, names: list[str] | None = None) -> Column:
    """True for files named by ``pattern`` or listed in ``names``.

    Files whose base name starts with ``_`` or ``.`` are never selected, as a
    file system listing hides them.  A literal prefix of the pattern is also
    emitted as ``startswith`` so a Parquet scan can skip row groups.
    """
    base = F.element_at(F.split(name, "/"), -1)
    visible = ~(base.startswith("_") | base.startswith("."))
    chosen = F.lit(False)
    if pattern is not None:
        prefix = glob_prefix(pattern)
        match = name.rlike(glob_regex(pattern))
        if prefix:
            match = name.startswith(prefix) & match
        chosen = chosen | match
    if names:
        chosen = chosen | name.isin(list(names))
    return visible & chosen


def file_year(name: Column) -> Column:
    """Integer of the first four characters of a file name, NULL unless four digits."""
    head = F.substring(name, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
