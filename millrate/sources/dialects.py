"""Typed readings of delimited roll, address and totals lines.

Each reader takes a DataFrame of raw lines (a ``line`` column, plus any
columns named in ``keep`` that should ride along, such as ``file_name`` and
``byte_offset``) and returns typed rows.  The lines may come from landed
line tables or from text files (:mod:`millrate.sources.files`); the reading
is the same either way and is a pure projection and filter, so it runs in
the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrate.functions.parsing import (
    decimal_sql,
    field_sql,
    fields_sql,
    integer_sql,
    is_decimal_sql,
    is_jvm_double_sql,
    jvm_double_sql,
    lenient_text_sql,
    sql_string,
    strict_fields_sql,
    strip_cr_sql,
    warehouse_text_sql,
    whitespace_fields_sql,
)
from millrate.schemas import ADDRESS_COLUMNS, TAX_FIELDS

LENIENT = "lenient"
WAREHOUSE = "warehouse"
DIALECTS = (LENIENT, WAREHOUSE)

# Status of a tax-roll line, in the order the checks apply.
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
MISSING_AMOUNT = "missing_amount"
BAD_AMOUNT = "bad_amount"
OK = "ok"


def _text_rule(dialect: str):
    if dialect == LENIENT:
        return lenient_text_sql
    if dialect == WAREHOUSE:
        return warehouse_text_sql
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def tax_select_sql(dialect: str, arr: str) -> list[str]:
    """SELECT items turning a split tax line ``arr`` into the ten roll columns."""
    text = _text_rule(dialect)
    items = []
    for i, (name, dtype) in enumerate(TAX_FIELDS):
        value = field_sql(arr, i)
        if isinstance(dtype, T.DoubleType):
            expr = decimal_sql(value)
        elif isinstance(dtype, T.IntegerType):
            expr = integer_sql(value)
        else:
            expr = text(value)
        items.append(f"{expr} AS {name}")
    return items


def address_select_sql(dialect: str, arr: str) -> list[str]:
    """SELECT items turning a split address line ``arr`` into folio, street, postal code."""
    text = _text_rule(dialect)
    return [f"{text(field_sql(arr, i))} AS {name}" for i, name in enumerate(ADDRESS_COLUMNS)]


def _staged(lines: DataFrame, keep: Sequence[str], strip_cr: bool = True) -> DataFrame:
    body = F.expr(strip_cr_sql("line")) if strip_cr else F.col("line")
    return lines.select(*keep, body.alias("_line"))


def _cols(items: list[str]) -> list[Column]:
    return [F.expr(s) for s in items]


def read_tax(lines: DataFrame, dialect: str = LENIENT, keep: Sequence[str] = ()) -> DataFrame:
    """Tax-roll lines as the ten typed roll columns.

    One trailing CR is removed and an empty line gives no row.  Fields are
    split at every comma without quoting; missing fields are NULL and extra
    fields are ignored.  Numbers that do not parse are NULL.
    """
    staged = _staged(lines, keep).where(F.col("_line") != "")
    split = staged.select(*keep, F.expr(fields_sql("_line")).alias("_f"))
    return split.select(*keep, *_cols(tax_select_sql(dialect, "_f")))


def read_address(
    lines: DataFrame, dialect: str = LENIENT, sep: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Address lines as folio, street_name, postal_code (see :func:`read_tax`)."""
    staged = _staged(lines, keep).where(F.col("_line") != "")
    split = staged.select(*keep, F.expr(fields_sql("_line", sep)).alias("_f"))
    return split.select(*keep, *_cols(address_select_sql(dialect, "_f")))


def _fail_on(bad: Column, message: Column) -> Column:
    """Filter condition that raises for a bad row and keeps every good one.

    Kept in a filter (not a projection) so that column pruning cannot drop
    it: even ``count()`` evaluates it.
    """
    return F.when(bad, F.raise_error(message)).otherwise(F.lit(True))


def _where_label(keep: Sequence[str]) -> Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in keep if c in ("file_name", "byte_offset", "file_path")]
    return F.concat_ws(":", *parts) if parts else F.lit("line")


def strict_ok_sql(arr: str) -> str:
    """True when the strict reading accepts a line split (keeping empty fields) into ``arr``.

    The strict reading drops trailing empty fields and then needs ten
    fields with a decimal tenth.  A decimal tenth field is not empty, so
    dropping never reaches it; and whenever ten fields remain, the tenth is
    the same field in both splits.  So the test needs no second split: ten
    or more fields and a decimal tenth field.
    """
    return f"(size({arr}) >= 10 AND {is_decimal_sql(field_sql(arr, 9))})"


def payments_strict(lines: DataFrame, keep: Sequence[str] = (), fail: bool = True) -> DataFrame:
    """Folio (third field, verbatim) and amount (tenth field) of each tax line.

    A line is bad when fewer than ten fields remain after dropping trailing
    empty fields, or the tenth is not a decimal or scientific number; blank
    and header lines are bad.  With ``fail`` a bad line fails the whole
    read; otherwise the result carries ``strict_ok`` and NULL values for bad
    lines.
    """
    staged = _staged(lines, keep)
    split = staged.select(*keep, "_line", F.expr(fields_sql("_line")).alias("_f"))
    ok = F.expr(strict_ok_sql("_f"))
    folio = F.expr(field_sql("_f", 2))
    value = F.expr(decimal_sql(field_sql("_f", 9)))
    if fail:
        message = F.concat(F.lit("bad tax-roll line at "), _where_label(keep), F.lit(": "), F.col("_line"))
        return split.where(_fail_on(~ok, message)).select(*keep, folio.alias("folio"), value.alias("tax_paid"))
    return split.select(
        *keep,
        ok.alias("strict_ok"),
        F.when(ok, folio).alias("folio"),
        F.when(ok, value).alias("tax_paid"),
    )


def address_strict(lines: DataFrame, keep: Sequence[str] = (), fail: bool = True) -> DataFrame:
    """Folio, street and postal code of each comma address line, failing on a short line.

    Without ``fail``, short lines are left out instead.

    Trailing empty fields are dropped; fewer than three remaining fields
    (blank lines included) fail the read.  Values are verbatim, never NULL.
    """
    staged = _staged(lines, keep)
    split = staged.select(*keep, "_line", F.expr(strict_fields_sql("_line")).alias("_f"))
    bad = F.size("_f") < 3
    message = F.concat(F.lit("bad address line at "), _where_label(keep), F.lit(": "), F.col("_line"))
    return split.where(_fail_on(bad, message) if fail else ~bad).select(
        *keep, *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(ADDRESS_COLUMNS)]
    )


WHITESPACE = "whitespace"
TAB = "tab"


def totals_strict(
    lines: DataFrame, keep: Sequence[str] = (), strip_cr: bool = False, split_at: str = WHITESPACE, fail: bool = True
) -> DataFrame:
    """Saved totals: folio and total.  Without ``fail``, bad lines are left out.

    By default a line is split at every single white-space character, as
    totals from other systems are read; ``split_at="tab"`` splits only at
    tabs, which reads back exactly the ``folio<TAB>total`` lines this
    library writes, even for folios holding spaces.  The total must be
    present and read as a double in the form the JVM prints (``1.0E7``,
    ``4.9E-324``, ``NaN``); any other line, blank lines included, fails the
    read.  Fields past the second are ignored.
    """
    staged = _staged(lines, keep, strip_cr=strip_cr)
    if split_at == WHITESPACE:
        fields = whitespace_fields_sql("_line")
    elif split_at == TAB:
        last_tab = r"'(?s)^(.*)\\t([^\\t]*)$'"
        fields = f"array(regexp_extract(_line, {last_tab}, 1), regexp_extract(_line, {last_tab}, 2))"
    else:
        raise ValueError(f"unknown totals split {split_at!r}")
    split = staged.select(*keep, "_line", F.expr(fields).alias("_f"))
    second = field_sql("_f", 1)
    bad = ~F.expr(is_jvm_double_sql(second))
    message = F.concat(F.lit("bad totals line at "), _where_label(keep), F.lit(": "), F.col("_line"))
    return split.where(_fail_on(bad, message) if fail else ~bad).select(
        *keep, F.get(F.col("_f"), 0).alias("folio"), F.expr(jvm_double_sql(second)).alias("total_tax_paid")
    )


def tax_line_status_sql(line: str, arr: str) -> str:
    """Status of a tax-roll line: the first of blank, too_few_fields,
    missing_amount, bad_amount that applies, else ok.  ``arr`` is the line
    split at every comma, keeping empty fields."""
    tenth = field_sql(arr, 9)
    return (
        f"CASE WHEN {line} = '' THEN {sql_string(BLANK)} "
        f"WHEN size({arr}) < 10 THEN {sql_string(TOO_FEW_FIELDS)} "
        f"WHEN {tenth} RLIKE {sql_string(chr(92) + 'A' + chr(92) + 's*' + chr(92) + 'z')} THEN {sql_string(MISSING_AMOUNT)} "
        f"WHEN NOT {is_decimal_sql(tenth)} THEN {sql_string(BAD_AMOUNT)} "
        f"ELSE {sql_string(OK)} END"
    )


def tax_line_status(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every tax-roll line with its validation ``status`` and the typed fields.

    Never fails.  The ``ok`` lines are exactly the lines the strict reading
    accepts; the typed columns follow the lenient reading.
    """
    carry = [*keep, "line"] if "line" not in keep else list(keep)
    staged = _staged(lines, carry)
    split = staged.select(*carry, "_line", F.expr(fields_sql("_line")).alias("_f"))
    reading = F.struct(
        F.expr(tax_line_status_sql("_line", "_f")).alias("status"),
        *_cols(tax_select_sql(LENIENT, "_f")),
    )
    # Generating the reading keeps filters on ``status`` above this step,
    # so each line is split and parsed once however the result is filtered.
    return split.select(*carry, F.inline(F.array(reading)))
