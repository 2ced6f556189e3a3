"""Catalog tables over delimited text, loaded by overwrite, queried with SQL.

A database holds, per relation, an external text table over a folder (one
``value`` column per line) and a view that reads those lines the way a text
table does: ``''`` stays an empty string, exactly ``\\N`` is NULL, numbers
that do not parse are NULL, short lines are padded with NULL.  Tables are
external (``LOCATION``), so dropping one leaves its files.  Creating is
idempotent and loading replaces a table's files, so running a job twice
leaves one copy of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrate.functions.parsing import fields_sql, sql_string, strip_cr_sql
from millrate.operators.joins import join_address_totals
from millrate.sources.dialects import WAREHOUSE, address_select_sql, tax_select_sql

TAX = "tax"
ADDRESS = "address"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lines_table(name: str) -> str:
    """Name of the text table holding the raw lines behind a view."""
    return f"{name}_lines"


def _view_sql(database: str, name: str, select_items: list[str]) -> str:
    line = strip_cr_sql("value")
    src = f"{_ident(database)}.{_ident(lines_table(name))}"
    return (
        f"CREATE VIEW IF NOT EXISTS {_ident(database)}.{_ident(name)} AS "
        f"SELECT {', '.join(select_items)} FROM "
        f"(SELECT {fields_sql(line)} AS f FROM {src} WHERE {line} <> '')"
    )


def register_tables(
    spark: SparkSession,
    database: str,
    tax_dir: str,
    address_dir: str,
    database_dir: str | None = None,
) -> None:
    """Create the database and the ``tax`` and ``address`` tables if absent.

    Registering again changes nothing and keeps the data.
    """
    location = f" LOCATION {sql_string(database_dir)}" if database_dir else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{location}")
    for name, folder in ((TAX, tax_dir), (ADDRESS, address_dir)):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(lines_table(name))} (value STRING) "
            f"USING text OPTIONS (lineSep {sql_string(chr(10))}) LOCATION {sql_string(folder)}"
        )
    spark.sql(_view_sql(database, TAX, tax_select_sql(WAREHOUSE, "f")))
    spark.sql(_view_sql(database, ADDRESS, address_select_sql(WAREHOUSE, "f")))


def load_overwrite(spark: SparkSession, database: str, name: str, paths: str | Sequence[str]) -> None:
    """Replace a table's contents with the lines of the files named by ``paths``.

    Bytes are copied line by line without any parsing, so ``''`` and ``\\N``
    reach the table unchanged.  Loading the same files twice leaves one copy.
    """
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    lines.write.insertInto(f"{_ident(database)}.{_ident(lines_table(name))}", overwrite=True)


def table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{_ident(database)}.{_ident(name)}")


def statement(spark: SparkSession, database: str) -> DataFrame:
    """Each address row with its folio's total tax paid, from the two tables."""
    return join_address_totals(table(spark, database, ADDRESS), table(spark, database, TAX))


def run_warehouse_job(
    spark: SparkSession,
    database: str,
    database_dir: str,
    tax_files: str | Sequence[str],
    address_files: str | Sequence[str],
) -> DataFrame:
    """Create (if absent) and overwrite-load both tables, then query the statement."""
    root = database_dir.rstrip("/")
    register_tables(spark, database, f"{root}/{TAX}", f"{root}/{ADDRESS}", root)
    load_overwrite(spark, database, TAX, tax_files)
    load_overwrite(spark, database, ADDRESS, address_files)
    return statement(spark, database)
