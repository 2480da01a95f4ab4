"""Row numbers over data of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelink.session import checkpointed

#: Positions inside a partition take the lower bits of Spark's increasing ids.
ROWS_IN_PARTITION = 1 << 33


def with_rank(rows: DataFrame, groups: list[str], order: str, name: str) -> DataFrame:
    """``rows`` with each row's place within its group by ``order``, from 0, as the column ``name``.

    The rows are sorted into ranges that follow their number, so a large group spans
    many tasks. Each task numbers its own; only the counts per task and group are
    then added up. The sorted rows are stored, so ``rows`` is computed once.
    """
    placed = checkpointed(rows.repartitionByRange(*groups, order).sortWithinPartitions(*groups, order)
                          .withColumn("_at", F.monotonically_increasing_id())
                          .withColumn("_task", F.floor(F.col("_at") / ROWS_IN_PARTITION)))
    counts = placed.groupBy(*groups, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, [*groups, "_task"]).withColumn(name, F.col("_at") + F.col("_shift")).select(
        *rows.columns, name)
