"""Mixing sources to target weights, in exact quotas of blocks.

Each source is a stream of its documents in pseudo-random order, cut into
blocks of ``BLOCK_WORDS`` words. A source's quota of blocks is dealt out to the
output shards by a splitting tree: every node halves its blocks, and how many of
each source go left is a draw from the multivariate hypergeometric
distribution, so all shards get the same number of blocks and no block is lost.
A permutation of the block numbers says which blocks a shard's quota means.

Everything is a DataFrame expression. Only the source table, with one row per
source, is ever gathered; documents are summed and ordered within 1,024 ranges
of their hash, so one huge source is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 1024
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_PASSES = 3
SHARDS = 16
#: Columns that ``mix_sources`` adds.
MADE = ("size", "source_size", "target", "pieces")
SEED = 17

_PRIME = 2_147_483_647  # has no common factor with any smaller number of blocks


def count_words(text: Column) -> Column:
    """Runs of anything but blanks and the control characters from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add each source's ``target`` words to rows of ``key_, none_, source_size``.

    The sources share the sum of all sizes by weight. One that would go beyond
    ``MOST_PASSES`` times its size stops there, and the rest is shared anew: with
    the sources in the order in which they stop, the final share per unit of
    weight is the highest that any prefix of stopped sources leaves.
    """
    by_name = Window.orderBy("none_", "key_")
    number = (F.row_number().over(by_name) - 1).alias("number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = sources.select("*", number).withColumn("weight", weight.cast("double"))
    rows = rows.withColumn("most", F.lit(float(MOST_PASSES)) * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / weights_left)
    share = F.max("share").over(everything)
    return rows.withColumn("target", F.least("most", F.col("weight") * share)).drop("weight", "most", "share")


def _left_blocks(own: Column, blocks: Column, room: Column, chance: Column) -> Column:
    """How many of ``own`` blocks are among ``room`` drawn from ``blocks``: a hypergeometric draw.

    Sums the distribution upwards from nine standard deviations below the mean,
    beyond which nothing is left at double precision, until ``chance`` is reached.
    """
    mean = room * own / blocks
    spread = 9 * F.sqrt(mean * (1 - own / blocks) * (blocks - room) / F.greatest(blocks - 1, F.lit(1))) + 9
    first = F.greatest(F.lit(0), room - (blocks - own), F.floor(mean - spread)).cast("long")
    last = F.least(own, room, F.ceil(mean + spread)).cast("long")
    numbers = F.sequence(first, last)

    def onward(weight: Column, k: Column) -> Column:
        return weight * ((own - k).cast("double") * (room - k)) / ((k + 1).cast("double") * (blocks - own - room + k + 1))

    total = F.aggregate(numbers, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), lambda s, k: F.struct(
        onward(s["w"], k).alias("w"), (s["sum"] + s["w"]).alias("sum")), lambda s: s["sum"])
    start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), (total * chance).alias("goal"), first.alias("k"))
    return F.when(blocks > 0, F.aggregate(numbers, start, lambda s, k: F.struct(
        onward(s["w"], k).alias("w"), (s["sum"] + s["w"]).alias("sum"), s["goal"].alias("goal"),
        F.when(s["sum"] < s["goal"], k).otherwise(s["k"]).alias("k")), lambda s: s["k"])).otherwise(F.lit(0).cast("long"))


def deal_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Split rows of ``number, quota`` among ``shards`` (a power of two).

    Returns ``number`` and ``ends``: for each shard in order, the number of the
    source's blocks that it and the shards before it have.
    """
    levels = shards.bit_length() - 1
    if shards != 1 << levels:
        raise ValueError("the number of shards must be a power of two")
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "quota"))),
                                   lambda x: x["quota"]).alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    for level in range(levels):
        blocks = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)
        nodes = nodes.withColumn("blocks", blocks)
        start = F.struct(F.col("blocks").alias("blocks"), F.floor((F.col("blocks") + F.col("node") % 2) / 2).alias("room"),
                         F.array().cast("array<long>").alias("left"))

        def deal(state: Column, own: Column) -> Column:
            draw = F.struct(F.lit(seed), F.lit(level), F.col("node"), F.size(state["left"]))
            chance = F.shiftrightunsigned(F.xxhash64(draw), 11) / float(1 << 53)
            gone = _left_blocks(own, state["blocks"], state["room"], chance)
            # The draw stands in an array of one, so that it is made once and used twice.
            return F.element_at(F.transform(F.array(gone), lambda g: F.struct(
                (state["blocks"] - own).alias("blocks"), (state["room"] - g).alias("room"),
                F.concat(state["left"], F.array(g)).alias("left"))), 1)

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, deal, lambda s: s["left"]))
        right = F.zip_with("quotas", "left", lambda q, g: q - g)
        nodes = nodes.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))).alias("n")).select("n.*")
    dealt = nodes.select(F.col("node").alias("shard"), F.posexplode("quotas").alias("at", "own"))
    upto = Window.partitionBy("at").orderBy("shard")
    dealt = dealt.select("at", "shard", F.sum("own").over(upto).alias("end"))
    return dealt.groupBy((F.col("at")).alias("number")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"]).alias("ends"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", block_words: int = BLOCK_WORDS, shards: int = SHARDS,
                seed: int = SEED) -> DataFrame:
    """All rows of ``docs`` with what the mix takes of each.

    New columns: ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source), and ``pieces``: runs of words as ``shard, pass, first, n``.
    Words repeat in another pass only after the whole source was taken once.
    Null sources form a source of their own, the last; texts without words have
    no pieces. Reruns give the same pieces. Existing columns with these names
    are replaced.
    """
    others = [c for c in docs.columns if c not in MADE]
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    # Under names of their own, no column of the table can clash with those made here.
    names = {f"own_{c}": c for c in others}
    rows = docs.select(*[F.col(c).alias(own) for own, c in names.items()],
                       count_words(F.col(text_column)).alias("size"), order.alias("order_"),
                       F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("key_"),
                       F.col(source_column).isNull().alias("none_"))
    rows = rows.withColumn("range_", (F.shiftright("order_", 54) + 512).cast("int"))
    ranges = rows.groupBy("none_", "key_", "range_").agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("none_", "key_").agg(F.sum("range_size").alias("source_size")))
    size = F.greatest("source_size", F.lit(1))
    sources = (sources.withColumn("words", F.round("target").cast("long"))
               .withColumn("passes", F.floor(F.col("words") / size))
               .withColumn("rest", F.col("words") % size)
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("quota", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    sources = sources.join(deal_quotas(sources.select("number", "quota"), shards, seed), "number")
    earlier = Window.partitionBy("none_", "key_").orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(sources, ["none_", "key_"])
    within = Window.partitionBy("none_", "key_", "range_").orderBy("order_", f"own_{id_column}", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("end_", F.sum("size").over(within)).join(ranges, ["none_", "key_", "range_"])
    rows = rows.withColumn("start_", F.col("range_start") + F.col("end_") - F.col("size"))
    return rows.select(*names, "size", "source_size", "target", _pieces(block_words, shards).alias("pieces")).select(
        *[F.col(own).alias(c) for own, c in names.items()], *MADE)


def _pieces(block_words: int, shards: int) -> Column:
    """The runs of a document's words that lie in blocks the mix takes."""
    start, size = F.col("start_"), F.col("size")
    whole = F.floor(F.col("source_size") / block_words)  # a last, shorter block stays last
    factor = F.lit(_PRIME) % F.greatest(whole, F.lit(1))

    def shard_of(number: Column) -> Column:
        """Binary search for the shard whose quota holds the block."""
        steps = [shards >> n for n in range(1, shards.bit_length())]
        return reduce(lambda at, step: F.element_at(F.transform(F.array(at), lambda a: a + F.when(
            F.element_at("ends", (a + step).cast("int")) <= number, step).otherwise(0)), 1), steps, F.lit(0))

    def piece(turn: Column, block: Column) -> Column:
        place = F.when(block < whole, (factor * block) % whole).otherwise(block)
        taken = F.when(turn < F.col("passes"), F.lit(block_words)).otherwise(
            F.greatest(F.lit(0), F.least(F.lit(block_words), F.col("rest") - place * block_words)))
        first = F.greatest(start, block * block_words)
        last = F.least(start + size, block * block_words + taken)
        return F.struct(shard_of(turn * F.col("blocks") + place).cast("int").alias("shard"), turn.cast("int").alias("pass"),
                        (first - start).alias("first"), (last - first).alias("n"))

    turns = F.sequence(F.lit(0).cast("long"), F.col("passes"))
    blocks = F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))
    pieces = F.flatten(F.transform(turns, lambda t: F.transform(blocks, lambda b: piece(t, b))))
    return F.when(size > 0, F.filter(pieces, lambda p: p["n"] > 0)).otherwise(
        F.array().cast("array<struct<shard:int,pass:int,first:bigint,n:bigint>>"))


def words_taken() -> Column:
    """How many words the mix takes of a row, repeats counted."""
    return F.aggregate("pieces", F.lit(0).cast("long"), lambda s, p: s + p["n"])


def shuffled_draws(mixed: DataFrame, id_column: str = "doc_id", seed: int = SEED) -> DataFrame:
    """The mix as a stream: one row for each piece, shuffled within its shard."""
    rows = mixed.select(id_column, F.explode("pieces").alias("piece")).select(id_column, "piece.*")
    return rows.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), F.col(id_column), "pass", "first"))


def whole_documents(mixed: DataFrame, id_column: str = "doc_id", seed: int = SEED) -> DataFrame:
    """The mix in whole documents, with the columns of the mixed table, shuffled within their shards.

    A document comes as often as its share of taken words says; a fraction is
    settled by a draw that depends on the id alone, so sources keep their shares.
    Each copy goes to the shard that its first piece of that pass was dealt to. Every
    task holds a random part of each shard, so their number isn't bound to the shards'.
    """
    names = {f"own_{c}": c for c in mixed.columns if c not in MADE}
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), F.col(id_column)), 11) / float(1 << 53)
    copies = F.floor(words_taken() / F.greatest("size", F.lit(1)) + chance).cast("int")
    rows = (mixed.select(*[F.col(c).alias(own) for own, c in names.items()], "pieces", copies.alias("copies"))
            .where("copies > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))))
    dealt = F.coalesce(F.get(F.filter("pieces", lambda p: p["pass"] == F.col("turn")), F.lit(0)), F.get("pieces", F.lit(0)))
    rows = rows.withColumn("shard", dealt["shard"]).withColumn(
        "order", F.xxhash64(F.lit(seed + 2), F.col(f"own_{id_column}"), "turn")).drop("pieces", "copies", "turn")
    return (rows.repartition("shard", "order").sortWithinPartitions("shard", "order")
            .select(*[F.col(own).alias(c) for own, c in names.items()]))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` dropped or repeated as the mix says, with all their columns, whatever their names."""
    names = {c: f"kept_{n}_{c}" for n, c in enumerate(docs.columns) if c in MADE}
    mixed = whole_documents(mix_sources(docs.withColumnsRenamed(names)))
    return mixed.withColumnsRenamed({new: old for old, new in names.items()})
