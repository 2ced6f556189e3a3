"""Reports over a tables folder: the typed roll and address tables.

Each function takes a session and the folder holding the tables (see
:mod:`millrate.tables`) and returns a DataFrame.  Sorted reports checkpoint
their rows at once, and payment joins first look for folios with very many
rows; the others run when an action is called.  Where a report can be stated exactly in SQL, the SQL sits
beside it as a constant named for what it computes, written for DuckDB over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrate import tables as tb
from millrate.operators import aggregates, joins, ordering, quality, relational, sketches
from millrate.plans.text_jobs import postal_order

_TAX = "pid, legal_type, folio, land_coordinate, zone_name, zone_category, plan, current_land_value, tax_assessment_year, tax_paid, source_file, received_at"


def _tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.load(spark, tables_dir, tb.TAX_ROLL)


def _address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.load(spark, tables_dir, tb.PROPERTY_ADDRESS)


PROJECTED_TAX_COLUMNS_SQL = "SELECT folio, tax_paid, tax_assessment_year AS assessment_year FROM tax_roll"


def projected_tax_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folio, amount and assessment year (as ``assessment_year``) of every roll row."""
    return relational.project_columns(_tax(spark, tables_dir))


ROWS_MISSING_PID_SQL = "SELECT * FROM tax_roll WHERE pid IS NULL"


def rows_missing_pid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll rows without a parcel id (NULL; ``''`` is a value), for data-quality follow-up."""
    return relational.filter_missing_pid(_tax(spark, tables_dir))


HIGH_TAX_ROWS_SQL = "SELECT * FROM tax_roll WHERE tax_assessment_year = 2015 AND tax_paid > 350000"


def high_tax_rows(
    spark: SparkSession, tables_dir: str, year: int = 2015, threshold: float = relational.HIGH_TAX_THRESHOLD
) -> DataFrame:
    """Roll rows of ``year`` (2015) paying more than ``threshold`` (350,000)."""
    return relational.filter_high_tax(_tax(spark, tables_dir), year, threshold)


LARGEST_PAYMENTS_SQL = """
SELECT row_number() OVER (ORDER BY tax_paid DESC, folio ASC NULLS FIRST) - 1 AS position, folio, tax_paid
FROM tax_roll WHERE tax_assessment_year = 2015 AND tax_paid > 3500000
"""


def largest_payments(
    spark: SparkSession, tables_dir: str, year: int = 2015, threshold: float = relational.LARGEST_PAYMENT_THRESHOLD
) -> DataFrame:
    """Payments of ``year`` (2015) above ``threshold`` (3,500,000), largest first, with their place in that order."""
    payments = relational.large_payments(_tax(spark, tables_dir), year, threshold)
    return ordering.with_global_position(payments, relational.largest_payments_order())


def preview_tax_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` roll rows, for a quick look."""
    return relational.preview_rows(_tax(spark, tables_dir), n)


def sampled_tax_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """About ``fraction`` (one percent) of the roll rows, each kept independently, for exploration."""
    return relational.sample_rows(_tax(spark, tables_dir), fraction, seed)


RECORD_COUNTS_SQL = "SELECT count(pid) AS pid_count, count(*) AS row_count FROM tax_roll"


def record_counts(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Rows with a parcel id and all rows of the roll, or of one assessment year."""
    return relational.count_records(_tax(spark, tables_dir), year)


RECORD_COUNTS_BY_FILE_SQL = """
SELECT source_file, count(pid) AS pid_count, count(*) AS row_count FROM tax_roll GROUP BY source_file
"""


def record_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, rows with a parcel id and all rows, to check loads against deliveries."""
    return relational.count_records_by_file(_tax(spark, tables_dir))


MISSING_PID_BY_YEAR_SQL = """
SELECT tax_assessment_year, count(*) FILTER (WHERE pid IS NULL) AS missing_pid, count(*) AS row_count
FROM tax_roll GROUP BY tax_assessment_year
"""


def missing_pid_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assessment year, rows lacking a parcel id out of all rows."""
    return relational.missing_pid_by_year(_tax(spark, tables_dir))


ROWS_OF_2014_AND_2015_FILES_SQL = f"""
SELECT {_TAX} FROM tax_roll WHERE starts_with(source_file, '2014')
UNION ALL
SELECT {_TAX} FROM tax_roll WHERE starts_with(source_file, '2015')
"""


def rows_of_two_years(spark: SparkSession, tables_dir: str, first: int = 2014, second: int = 2015) -> DataFrame:
    """The rows delivered in the ``first`` year's files followed by those of the ``second``'s."""
    return relational.union_years(_tax(spark, tables_dir), first, second)


UNION_COUNT_AUDIT_SQL = """
WITH t AS (SELECT * FROM tax_roll)
SELECT '2014' AS source, count(pid) FILTER (WHERE starts_with(source_file, '2014')) AS pid_count,
       count(*) FILTER (WHERE starts_with(source_file, '2014')) AS row_count FROM t
UNION ALL
SELECT '2015', count(pid) FILTER (WHERE starts_with(source_file, '2015')),
       count(*) FILTER (WHERE starts_with(source_file, '2015')) FROM t
UNION ALL
SELECT 'union', count(pid) FILTER (WHERE starts_with(source_file, '2014') OR starts_with(source_file, '2015')),
       count(*) FILTER (WHERE starts_with(source_file, '2014') OR starts_with(source_file, '2015')) FROM t
"""


def union_count_audit(spark: SparkSession, tables_dir: str, first: int = 2014, second: int = 2015) -> DataFrame:
    """Counts of the two years' files and of their union, to compare."""
    return relational.union_count_audit(_tax(spark, tables_dir), first, second)


REPEATED_TAX_ROWS_SQL = f"""
SELECT {_TAX}, count(*) AS copies FROM tax_roll GROUP BY ALL HAVING count(*) >= 2
"""


def repeated_tax_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll rows that occur more than once, with how often."""
    return relational.repeated_rows(_tax(spark, tables_dir))


LATE_ROWS_PER_FILE_SQL = """
SELECT source_file, tax_assessment_year, count(*) AS late_rows, min(received_at) AS first_received
FROM tax_roll
WHERE tax_assessment_year IS NOT NULL
  AND regexp_matches(substr(source_file, 1, 4), '^[0-9]{4}$')
  AND tax_assessment_year < CAST(substr(source_file, 1, 4) AS INTEGER)
GROUP BY source_file, tax_assessment_year
"""


def late_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and year, rows whose assessment year is older than the file's year."""
    return relational.late_roll_rows(_tax(spark, tables_dir))


TOTAL_BY_FOLIO_SQL = "SELECT folio, sum(tax_paid) AS total_tax_paid FROM tax_roll GROUP BY folio"


def total_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tax paid per folio over all years (NULL folios as one group)."""
    return aggregates.total_by_folio(_tax(spark, tables_dir))


VALIDATED_TOTAL_BY_FOLIO_SQL = """
SELECT folio, sum(tax_paid) AS total FROM tax_roll
WHERE folio IS NOT NULL AND tax_paid IS NOT NULL GROUP BY folio
"""


def validated_total_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per folio over rows that have both a folio and an amount."""
    return aggregates.total_by_folio_strict(_tax(spark, tables_dir))


YEARLY_TOTALS_BY_FOLIO_SQL = """
SELECT folio, tax_assessment_year, sum(tax_paid) AS total_tax_paid, count(*) AS payment_rows
FROM tax_roll GROUP BY folio, tax_assessment_year
"""


def yearly_totals_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax paid and payment rows per folio and assessment year."""
    return aggregates.yearly_totals_by_folio(_tax(spark, tables_dir))


TOP_FOLIOS_BY_TOTAL_SQL = """
WITH t AS (SELECT folio, sum(tax_paid) AS total_tax_paid FROM tax_roll WHERE folio IS NOT NULL GROUP BY folio)
SELECT CAST(row_number() OVER (ORDER BY total_tax_paid DESC, folio) AS INTEGER) AS rank, folio, total_tax_paid
FROM t WHERE total_tax_paid IS NOT NULL
ORDER BY total_tax_paid DESC, folio LIMIT 100
"""


def top_folios_by_total(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` (100) folios that paid the most in total, ranked."""
    return aggregates.top_folios_by_total(_tax(spark, tables_dir), k)


PAYMENTS_BY_FOLIO_SQL = """
SELECT folio,
       list({'tax_assessment_year': tax_assessment_year, 'tax_paid': tax_paid}
            ORDER BY tax_assessment_year ASC NULLS FIRST, tax_paid ASC NULLS FIRST) AS payments,
       count(*) AS n_payments
FROM tax_roll GROUP BY folio
"""


def payments_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each folio's payments as one list sorted by year and amount."""
    return aggregates.group_by_folio(_tax(spark, tables_dir))


ADDRESS_PAYMENT_PAIRS_SQL = """
SELECT a.folio, a.street_name, a.postal_code, t.tax_paid
FROM property_address a JOIN tax_roll t ON a.folio = t.folio
"""


def address_payment_pairs(spark: SparkSession, tables_dir: str, join_type: str = "inner") -> DataFrame:
    """Each address row paired with each payment of the same folio (``join_type``: inner, any case)."""
    return joins.join_inner(_address(spark, tables_dir), _tax(spark, tables_dir), join_type)


_TOTALS_CTE = "totals AS (SELECT folio, sum(tax_paid) AS total_tax_paid FROM tax_roll WHERE folio IS NOT NULL GROUP BY folio)"

STATEMENT_SQL = f"""
WITH {_TOTALS_CTE}
SELECT a.folio, a.street_name, a.postal_code, t.total_tax_paid
FROM property_address a JOIN totals t ON a.folio = t.folio
"""


def statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address with its folio's total tax paid: the statement."""
    return joins.join_address_totals(_address(spark, tables_dir), _tax(spark, tables_dir))


STATEMENT_WITH_BOTH_KEYS_SQL = f"""
WITH {_TOTALS_CTE}
SELECT a.folio, a.street_name, a.postal_code, t.folio AS totals_folio, t.total_tax_paid
FROM property_address a JOIN totals t ON a.folio = t.folio
"""


def statement_with_both_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement with the totals' folio kept beside the address's."""
    return joins.join_keep_keys(_address(spark, tables_dir), _tax(spark, tables_dir))


POSTAL_ORDER = "postal_code ASC NULLS FIRST, folio ASC NULLS FIRST, street_name ASC NULLS FIRST, total_tax_paid ASC NULLS FIRST"

STATEMENT_BY_POSTAL_CODE_SQL = f"""
WITH {_TOTALS_CTE},
s AS (SELECT a.folio, a.street_name, a.postal_code, t.folio AS totals_folio, t.total_tax_paid
      FROM property_address a JOIN totals t ON a.folio = t.folio)
SELECT row_number() OVER (ORDER BY {POSTAL_ORDER}) - 1 AS position, * FROM s
"""


def statement_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement with both keys, sorted by postal code (NULL first), with positions."""
    s = joins.join_keep_keys(_address(spark, tables_dir), _tax(spark, tables_dir))
    return ordering.with_global_position(s, postal_order())


FIRST_BY_POSTAL_CODE_SQL = STATEMENT_BY_POSTAL_CODE_SQL + "\nORDER BY position LIMIT 5"


def first_by_postal_code(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the postal-code sorted statement."""
    s = joins.join_keep_keys(_address(spark, tables_dir), _tax(spark, tables_dir))
    return ordering.top_k_with_position(s, postal_order(), k)


HIGH_TAX_WITH_ADDRESS_SQL = """
SELECT a.folio, a.street_name, a.postal_code, t.tax_paid
FROM property_address a JOIN tax_roll t ON a.folio = t.folio
WHERE t.tax_assessment_year = 2015 AND t.tax_paid > 350000
"""


def high_tax_with_address(
    spark: SparkSession, tables_dir: str, year: int = 2015, threshold: float = relational.HIGH_TAX_THRESHOLD
) -> DataFrame:
    """Payments of ``year`` (2015) above ``threshold`` (350,000) with the paying property's addresses."""
    return joins.high_tax_with_address(_tax(spark, tables_dir), _address(spark, tables_dir), year, threshold)


UNMATCHED_FOLIOS_SQL = """
SELECT DISTINCT folio, 'no_address' AS side FROM tax_roll
WHERE folio IS NOT NULL AND folio NOT IN (SELECT folio FROM property_address WHERE folio IS NOT NULL)
UNION ALL
SELECT DISTINCT folio, 'no_tax' FROM property_address
WHERE folio IS NOT NULL AND folio NOT IN (SELECT folio FROM tax_roll WHERE folio IS NOT NULL)
"""


def unmatched_folios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folios that drop out of the statement: paying without address, addressed without tax."""
    return joins.unmatched_folios(_tax(spark, tables_dir), _address(spark, tables_dir))


FOLIOS_WITH_MANY_ADDRESSES_SQL = """
WITH p AS (SELECT folio, street_name, postal_code, count(*) AS n FROM property_address
           WHERE folio IS NOT NULL GROUP BY ALL)
SELECT folio, count(*) AS address_count, sum(n)::BIGINT AS row_count FROM p GROUP BY folio HAVING count(*) >= 2
"""


def folios_with_many_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folios with two or more distinct addresses, which multiply statement rows."""
    return joins.folios_with_many_addresses(_address(spark, tables_dir))


_KIND = r"""CASE WHEN folio IS NULL THEN 'null' WHEN folio = '' THEN 'empty' WHEN folio = '\N' THEN 'marker'
  WHEN NOT regexp_matches(folio, '\A[0-9]{12}\z') AND regexp_matches(trim(folio), '\A[0-9]{12}\z') THEN 'padded'
  WHEN NOT regexp_matches(folio, '\A[0-9]{12}\z') THEN 'other' END"""

FOLIO_KEY_ANOMALIES_SQL = f"""
WITH k AS (SELECT 'tax_roll' AS table_name, {_KIND} AS kind FROM tax_roll
           UNION ALL SELECT 'property_address', {_KIND} FROM property_address)
SELECT table_name, kind, count(*) AS rows FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""


def folio_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of folio values that are not twelve plain digits, per table and kind."""
    return quality.folio_key_anomalies(
        {"tax_roll": _tax(spark, tables_dir), "property_address": _address(spark, tables_dir)}
    )


def distinct_folios_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying folios per assessment year."""
    return sketches.approx_distinct_folios_by_year(_tax(spark, tables_dir))


def tax_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile payment per assessment year."""
    return sketches.approx_tax_quantiles_by_year(_tax(spark, tables_dir))


def dominant_folios(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Folios holding more than about ``share`` of the roll rows, with estimated counts."""
    return sketches.approx_top_folios(_tax(spark, tables_dir), share)


def payment_chunks_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each folio's sorted payments as bounded chunks."""
    return aggregates.group_by_folio_chunks(_tax(spark, tables_dir))


YEARLY_CHANGE_BY_FOLIO_SQL = """
WITH y AS (SELECT folio, tax_assessment_year, sum(tax_paid) AS total_tax_paid FROM tax_roll
           WHERE folio IS NOT NULL AND tax_assessment_year IS NOT NULL GROUP BY ALL)
SELECT folio, tax_assessment_year, total_tax_paid,
       lag(tax_assessment_year) OVER w AS previous_year,
       lag(total_tax_paid) OVER w AS previous_total,
       total_tax_paid - lag(total_tax_paid) OVER w AS change
FROM y WINDOW w AS (PARTITION BY folio ORDER BY tax_assessment_year)
"""


def yearly_change_by_folio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folio and year, the total and its change from the folio's previous year."""
    return aggregates.yearly_change_by_folio(_tax(spark, tables_dir))


TAX_BY_ZONE_AND_YEAR_SQL = """
SELECT zone_category, tax_assessment_year, count(*) AS payment_rows, sum(tax_paid) AS total_tax_paid,
       count(DISTINCT folio) AS folios
FROM tax_roll GROUP BY zone_category, tax_assessment_year
"""


def tax_by_zone_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone category and year, payment rows, total paid and paying folios."""
    return aggregates.tax_by_zone_and_year(_tax(spark, tables_dir))
