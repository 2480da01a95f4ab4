"""Loading the standard tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Only the columns a job
selects are read: the scan prunes the rest and takes pushed-down filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "index_prices", "index_pages", "fx_sheet_rows", "fx_rates", "uom_ratios", "formulas",
    "base_prices", "proxies", "change_messages", "entity_records", "saved_manifests",
    "thin_index_prices", "published_reports",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
