"""Loading the domain tables from a folder of Parquet files.

A *tables folder* holds one Parquet data set per table, named
``<table>.parquet``: ``tax_roll``, ``tax_roll_lines``, ``property_address``,
``address_lines``, ``saved_totals_lines``, ``ledger_run_files``,
``ledger_run_totals``, ``roll_deliveries``, ``roll_delivery_lines``,
``folio_changes`` and ``counter_payments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAX_ROLL = "tax_roll"
TAX_ROLL_LINES = "tax_roll_lines"
PROPERTY_ADDRESS = "property_address"
ADDRESS_LINES = "address_lines"
SAVED_TOTALS_LINES = "saved_totals_lines"
LEDGER_RUN_FILES = "ledger_run_files"
LEDGER_RUN_TOTALS = "ledger_run_totals"
ROLL_DELIVERIES = "roll_deliveries"
ROLL_DELIVERY_LINES = "roll_delivery_lines"
FOLIO_CHANGES = "folio_changes"
COUNTER_PAYMENTS = "counter_payments"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
