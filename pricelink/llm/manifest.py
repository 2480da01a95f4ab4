"""A Merkle manifest of a dataset: one digest for the whole table, and a short proof for every row.

Rows are leaves, ordered by id within their branch (a language, say). Their
coordinates come from bitmaps instead of a sort: every branch has one bit per id
in use, in 64-bit words of which only non-empty ones are stored. A directory
holds the number of bits before each word, so a leaf's position is one lookup and
one population count. From there on each level of the tree is a grouping of
``FAN`` neighbours into an array with one slot per position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import checkpointed

#: Neighbouring nodes that are hashed into one.
FAN = 8
#: Words in a block of the directory, and blocks in a section, as powers of two: no window is longer.
BLOCK_BITS = 20
#: The word of rows without an id, above that of any id.
NO_ID = 1 << 58


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes; a null differs from any value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _before(parent: str, key: str) -> Column:
    """Rows counted in front of ``key``, within its parent."""
    order = Window.partitionBy("branch", parent).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("rows").over(order), F.lit(0))


def rank_directory(ids: DataFrame) -> DataFrame:
    """``branch, word, bits, rows, before, n`` from ``branch, word, id``: the bitmaps and where each word begins.

    ``rows`` exceeds the number of ``bits`` where ids repeat or are missing;
    ``n`` is the number of rows in the branch.
    """
    words = checkpointed(ids.groupBy("branch", "word").agg(
        F.coalesce(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")), F.lit(0)).alias("bits"),
        F.count("*").alias("rows")).withColumn("block", F.shiftright("word", BLOCK_BITS)))
    blocks = words.groupBy("branch", "block").agg(F.sum("rows").alias("rows")).withColumn(
        "section", F.shiftright("block", BLOCK_BITS))
    sections = blocks.groupBy("branch", "section").agg(F.sum("rows").alias("rows"))
    sections = sections.select("branch", "section", F.sum("rows").over(Window.partitionBy("branch")).alias("n"),
                               _before("branch", "section").alias("before_section"))
    blocks = blocks.select("branch", "section", "block", _before("section", "block").alias("before_block"))
    starts = blocks.join(sections, ["branch", "section"]).select(
        "branch", "block", "n", (F.col("before_section") + F.col("before_block")).alias("start"))
    words = words.withColumn("before", _before("block", "word"))
    return words.join(starts, ["branch", "block"]).select(
        "branch", "word", "bits", "rows", (F.col("start") + F.col("before")).alias("before"), "n")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``branch, id, digest`` and more) with their ``position`` in the branch and its size ``n``.

    Rows with the same id are ordered by digest; rows without an id come last.
    """
    word = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)).alias("word")
    directory = rank_directory(leaves.select("branch", word, "id"))
    found = leaves.select("*", word).join(directory, ["branch", "word"])
    single = F.col("rows") == F.bit_count("bits")
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    repeated = F.row_number().over(Window.partitionBy("branch", "word").orderBy(
        F.asc_nulls_last("id"), "digest")) - 1
    return reduce(DataFrame.union, [
        found.where(rule).withColumn("position", F.col("before") + inside).drop("word", "bits", "rows", "before")
        for rule, inside in ((single, lower), (~single, repeated))])


def _runs(nodes: DataFrame, slot: list[str]) -> DataFrame:
    """``FAN`` neighbours in one row each: ``branch, run, n, slots, digest``; a lone node keeps its digest."""
    runs = nodes.groupBy("branch", F.shiftright("position", FAN.bit_length() - 1).alias("run")).agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("position", "digest", *slot))).alias("slots"))
    joined = F.sha2(F.array_join("slots.digest", ""), 256)
    return checkpointed(runs.withColumn("digest", F.when(F.col("n") == 1, F.col("slots")[0]["digest"]).otherwise(joined)))


def grow(leaves: DataFrame, slot: list[str]) -> list[DataFrame]:
    """All levels above ``leaves`` (``branch, position, n, digest`` and the columns of ``slot``), lowest first."""
    levels = [_runs(leaves, slot)]
    while True:
        nodes = levels[-1].where(F.col("n") > FAN).select(
            "branch", F.col("run").alias("position"), F.ceil(F.col("n") / FAN).alias("n"), "digest")
        if nodes.isEmpty():
            return levels
        levels.append(_runs(nodes, []))


def tops(levels: list[DataFrame]) -> DataFrame:
    """``branch, digest``: the one node that is left of each branch."""
    return reduce(DataFrame.union, [level.where(F.col("n") <= FAN).select("branch", "digest") for level in levels])


def trace(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's slot with its ``path`` to the root, from ``above``: ``branch, path`` and more of each top.

    A path has one step a level: the digests left and right of the node among
    its neighbours.
    """
    carried = [c for c in above.columns if c not in ("branch", "path")]
    left, right = (F.array_join(F.slice("slots.digest", start, length), "") for start, length in (
        (F.lit(1), F.col("at")), (F.col("at") + 2, F.lit(FAN))))
    path = F.when(F.col("n") == 1, F.col("path")).otherwise(
        F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path"))
    parents = None
    for level in reversed(levels):
        rows = level.where(F.col("n") <= FAN).drop("digest").join(above, "branch")
        if parents is not None:
            rows = rows.unionByName(level.where(F.col("n") > FAN).drop("digest").join(parents, ["branch", "run"]))
        nodes = rows.select("*", F.posexplode("slots").alias("at", "slot")).select(
            "branch", "slot.*", path.alias("path"), *carried)
        parents = nodes.select("branch", F.col("position").alias("run"), "path", *carried)
    return nodes


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda low, step: F.sha2(F.concat(step["left"], low, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all neighbours on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def prove(rows: DataFrame, branch: str, id_column: str, digest: Column, carry: list[str] | None = None) -> DataFrame:
    """A manifest of all rows: id, ``leaf``, ``subroot`` (of its branch), ``root``, ``path``, and columns to ``carry``.

    Each branch is a tree of its rows by ascending id, and the branches' tops in
    order of their names, null first, make the last tree. A null branch is one
    like others. Rows with the same id are leaves of their own, ordered by
    digest, and rows without an id follow at the end. An empty table has no root
    and gives no rows. ``fold`` and ``path`` check a row without the others.
    The branches are ordered in one task.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("")).alias("branch"),
                         F.col(id_column).cast("long").alias("id"), digest.alias("digest"),
                         F.struct(F.lit(0).alias("_"), *(carry or [])).alias("carried"))
    levels = grow(place_leaves(leaves), ["id", "carried"])
    subroots = tops(levels).select(
        F.lit("").alias("branch"), (F.row_number().over(Window.orderBy("branch")) - 1).cast("long").alias("position"),
        F.count("*").over(Window.partitionBy()).alias("n"), "digest", F.col("branch").alias("name"))
    upper = grow(subroots, ["name"])
    step = "array<struct<left: string, right: string>>"
    root = tops(upper).select("branch", F.array().cast(step).alias("path"), F.col("digest").alias("root"))
    above = trace(upper, root).select(F.col("name").alias("branch"), "path", F.col("digest").alias("subroot"), "root")
    return trace(levels, above).select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col("carried")[c].alias(c) for c in carry or []])
