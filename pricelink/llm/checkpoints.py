"""Cutting lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelink.session import checkpointed, run_folder

__all__ = ["checkpointed", "stored"]


def stored(rows: DataFrame) -> DataFrame:
    """Like ``checkpointed``, as a compressed Parquet table: for rows that hold texts."""
    path = run_folder(rows.sparkSession, "stored")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
