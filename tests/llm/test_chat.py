"""Conversations stay whole, however tasks and batches divide their turns."""

from pyspark.sql import functions as F

from pricelink.llm import chat
from pricelink.llm.texts import SLICE_BYTES


def test_only_long_conversations_are_cut(spark):
    # Made-up turns: 400 ordinary conversations, one without an id, and one of several slices.
    turns = spark.range(400 * 40).select(
        F.when(F.col("id") >= 40, F.floor(F.col("id") / 40)).alias("conv_id"), (F.col("id") % 40).alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.repeat(F.concat(F.lit("word "), F.col("id").cast("string")), 30).alias("text"))
    long = spark.range(60).select(F.lit(1000).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                  F.repeat(F.lit("x"), SLICE_BYTES // 16).alias("text"))
    formatted = chat.format_conversations(turns.union(long).repartition(7)).persist()
    parts = {r.conv_id: r["count"] for r in formatted.groupBy("conv_id").count().collect()}
    assert parts.pop(1000) > 1 and len(parts) == 400 and set(parts.values()) == {1}
    told = {r.conv_id: r.n_turns for r in chat.conversation_digests(formatted).collect()}
    assert told.pop(1000) == 60 and set(told.values()) == {40}
    formatted.unpersist()


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(none)).collect() == []
