"""Near duplicates among embeddings: every pair of a high cosine, at a cost close to the number of vectors.

1. Equal vectors are one from here on.
2. Each vector is turned by random rotations and keeps the signs: binary codes.
   Stretches of these signs are keys, enough of them that two vectors at the very
   threshold share none with a chance below ``MISSED``. Among vectors with a common key
   those whose codes agree in as many signs as a linked pair has form a group.
3. Groups are searched with their vectors. The code of a vector, with its stored
   correction factor, gives an unbiased estimate of the cosine with any other
   vector, and a bound on its error. Only pairs that the bound leaves open are
   computed again in double precision.

Large keys and groups are cut into blocks, and every pair of blocks is searched by a
task of its own.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import checkpointed, stored
from pricelink.llm.components import connected_components
from pricelink.llm.texts import mix

#: Chance to miss a pair exactly at the threshold; above it, far lower.
MISSED = 1e-7
#: Signs of the code that is compared among vectors with a common key.
CODE_BITS = 128
#: Unrelated vectors that share one key on average.
MATES = 8
#: Vectors that one search holds at most.
BLOCK_CODES, BLOCK_VECTORS = 1 << 17, 1 << 13
#: One vector in this many is counted to find large keys.
SAMPLE = 64
#: Vectors with a common key up to which all pairs are compared.
FEW = 16
#: Rows of a group that are compared with all others at once.
STRIP = 256


def key_plan(vectors: int, cosine: float) -> tuple[int, int, int]:
    """Signs in a key, number of keys, and signs of the code that may differ within a linked pair."""
    differ = math.acos(cosine) / math.pi
    length = max(4, math.ceil(math.log2(max(vectors, 1) / MATES)))
    keys = math.ceil(math.log(MISSED) / math.log1p(-((1 - differ) ** length)))
    chances = np.cumsum([math.comb(CODE_BITS, n) * differ ** n * (1 - differ) ** (CODE_BITS - n)
                         for n in range(CODE_BITS + 1)])
    return length, keys, int(np.searchsorted(chances, 1 - MISSED))


@functools.lru_cache(maxsize=8)
def rotations(width: int, rows: int) -> np.ndarray:
    """``rows`` directions: as many random rotations of the space as it takes, always the same ones."""
    rng = np.random.default_rng(width)
    turns = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-rows // width))]
    return np.concatenate(turns)[:rows]


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of length 1, for each number of components that occurs."""
    widths = np.diff(column.offsets.to_numpy())
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        vectors = vectors.astype(np.float64).reshape(-1, width)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sketch(vectors: DataFrame, length: int, keys: int) -> DataFrame:
    """``key, number, code_1, code_2``: one row for each key of a vector, from ``number, vector``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                for rows, vectors in unit_vectors(batch.column(1)):
                    signs = vectors @ rotations(vectors.shape[1], CODE_BITS + length * keys).T > 0
                    codes = np.packbits(signs[:, :CODE_BITS], axis=1).view(np.int64)
                    parts = signs[:, CODE_BITS:].reshape(len(rows), keys, length)
                    names = np.zeros((len(rows), keys), np.uint64)
                    for part in range(0, length, 32):  # a key of any length, 32 signs at a time
                        stretch = parts[:, :, part:part + 32]
                        names = mix(names + stretch @ (np.uint64(1) << np.arange(stretch.shape[2], dtype=np.uint64))
                                    + np.uint64(1))
                    names = mix(names + np.arange(keys, dtype=np.uint64) + np.uint64(vectors.shape[1] << 32))
                    numbers = batch.column(0).to_numpy()[rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names.view(np.int64).ravel()), *(pa.array(np.repeat(c, keys)) for c in (
                            numbers, np.ascontiguousarray(codes[:, 0]), np.ascontiguousarray(codes[:, 1])))],
                        names=["key", "number", "code_1", "code_2"])

    return vectors.select("number", "vector").mapInArrow(
        apply, "key long, number long, code_1 long, code_2 long")


def in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """``rows`` once for every search they take part in: ``one, two``, a pair of blocks, and their own ``block``."""
    own = F.pmod(F.xxhash64("number"), blocks).cast("int")
    rows = rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other")


def whole_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of sorted batches with the offsets of each search in them; none is cut in two.

    The first three columns say which search a row belongs to.
    """
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        keys = [table.column(i).to_numpy() for i in range(3)]
        changed = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        return np.concatenate([[0], np.flatnonzero(changed) + 1])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = starts(pa.Table.from_batches([batch]))[-1]
        if held and all(held[-1].column(i)[-1] == batch.column(i)[0] for i in range(3)) and last == 0:
            held.append(batch)  # one search goes on through the whole batch
            continue
        table = pa.Table.from_batches([*held, batch])
        begins = starts(table)
        if len(begins) > 1:
            yield table.slice(0, begins[-1]), begins
        held = table.slice(begins[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(starts(table), table.num_rows)


def alike_codes(codes: np.ndarray, begins: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all rows of one search whose codes differ in ``most`` signs at most.

    In a large search, each row found leaves the ones still to be found, so a crowd of
    near copies takes as many steps as it has rows, and is tied to its first row.
    """
    ends = np.repeat(begins[1:], np.diff(begins))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    sizes = np.diff(begins)
    left = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
    step = 1
    while len(left):
        left = left[left + step < ends[left]]
        near = np.bitwise_count(codes[left] ^ codes[left + step]).sum(axis=1) <= most
        found.append((left[near], left[near] + step))
        step += 1
    for begin, end in zip(begins[:-1][sizes > FEW].tolist(), begins[1:][sizes > FEW].tolist()):
        left = np.arange(begin, end)
        while len(left):
            root, front, left = left[0], left[:1], left[1:]
            while len(front) and len(left):
                near = (np.bitwise_count(codes[front[:16], None] ^ codes[None, left]).sum(axis=2) <= most).any(axis=0)
                found.append((np.full(near.sum(), root), left[near]))
                front, left = np.append(front[16:], left[near]), left[~near]
    a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    return a, b


def groups_of(vectors: DataFrame, cosine: float) -> DataFrame:
    """``number, group`` of all vectors that may be linked with another, from ``number, vector``."""
    length, keys, most = key_plan(vectors.count(), cosine)
    sampled = sketch(vectors.where(F.pmod(F.xxhash64("number"), F.lit(SAMPLE)) == 0), length, keys)
    blocks = F.ceil(2 * SAMPLE * F.count("*") / BLOCK_CODES).cast("int")
    large = checkpointed(sampled.groupBy("key").agg(blocks.alias("blocks")).where("blocks > 2"))
    rows = sketch(vectors, length, keys)
    if large.isEmpty():
        rows = rows.withColumns({"one": F.lit(0), "two": F.lit(0)})
    else:
        rows = in_blocks(rows.join(large, "key", "left"), F.coalesce("blocks", F.lit(1)))
    rows = rows.select("key", "one", "two", "number", "code_1", "code_2")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_searches(batches):
            numbers, *codes = (table.column(i).to_numpy() for i in (3, 4, 5))
            a, b = alike_codes(np.stack(codes, axis=1).view(np.uint64), begins, most)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[a]), pa.array(numbers[b])], names=["a", "b"])

    edges = rows.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "number").mapInArrow(
        apply, "a long, b long")
    return connected_components(edges).withColumnRenamed("node", "number").withColumnRenamed("component", "group")


def linked_rows(vectors: np.ndarray, cosine: float, copies: np.ndarray,
                left: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of length 1: the copies linked with it, and the first vector it is connected to.

    With ``left`` (true for the vectors of one block), only pairs between the two
    blocks count.
    """
    size, width = vectors.shape
    turned = (vectors @ rotations(width, width).T).astype(np.float32)
    codes = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(width))
    factors = (codes * turned).sum(axis=1)  # how much of a vector lies along its own code
    # For a linked pair, the estimate errs by the sine of their angle times the code's other part at most.
    error = math.sqrt(max(1 - cosine ** 2, 0)) * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors
    codes /= factors[:, None]
    count, root = np.zeros(size, np.int64), np.arange(size)
    for start in range(0, size, STRIP):
        strip = np.arange(start, min(start + STRIP, size))
        unsure = codes[strip] @ turned[start:].T >= (cosine - error[strip] - 1e-5)[:, None]
        unsure &= strip[:, None] < np.arange(start, size)
        if left is not None:
            unsure &= left[strip, None] != left[start:]
        others = np.flatnonzero(unsure.any(axis=0))
        if not len(others):
            continue
        links = unsure[:, others] & (vectors[strip] @ vectors[start + others].T >= cosine)
        others += start
        count[strip] += links @ copies[others]
        count[others] += copies[strip] @ links
        for row in np.flatnonzero(links.any(axis=1)):
            joined = np.append(root[others[links[row]]], root[strip[row]])
            if (joined != joined[0]).any():
                root[np.isin(root, joined)] = joined.min()
    return count, root


def exact_links(groups: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links``: each linked vector, one that it is connected to, and how many copies it is linked with.

    ``groups`` has ``group, number, copies, vector``. A vector in several blocks has several rows.
    """
    blocks = groups.groupBy("group").agg(F.ceil(2 * F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    rows = in_blocks(groups.join(blocks, "group"), F.col("blocks")).select(
        "group", "one", "two", "block", "number", "copies", "vector")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_searches(batches):
            for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
                search = table.slice(begin, end - begin).combine_chunks()
                one, two, block, numbers, copies = (search.column(i).to_numpy() for i in range(1, 6))
                for members, vectors in unit_vectors(pa.concat_arrays(search.column(6).chunks)):
                    left = block[members] == one[0] if one[0] != two[0] else None
                    count, root = linked_rows(vectors, cosine, copies[members], left)
                    linked = np.flatnonzero(count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[members][linked]), pa.array(numbers[members][root[linked]]),
                         pa.array(count[linked])], names=["a", "b", "links"])

    return rows.repartition("group", "one", "two").sortWithinPartitions("group", "one", "two", "number").mapInArrow(
        apply, "a long, b long, links long")


def link_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """The group of near duplicates of every vector, by links of ``cosine`` or more.

    Columns: the id, ``n_links`` (other vectors linked with it), ``component_id``
    (the lowest id that links lead to, itself included) and ``kept`` (true for
    the vector that has this id). Vectors that are null, empty, zero or hold a
    null or non-finite component are linked with nothing, and so are vectors of
    different lengths. Repeated rows are linked like any other equal vectors; rows
    without an id are linked too, but don't name a group.
    """
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, vector))
    rows = rows.withColumns({"hash_1": F.xxhash64("vector"), "hash_2": F.xxhash64(F.lit(1), "vector")})
    sets = stored(rows.where("vector is not null").groupBy("hash_1", "hash_2").agg(
        F.count("*").alias("copies"), F.min("id").alias("lowest"), F.first("vector").alias("vector")).withColumn(
        "number", F.monotonically_increasing_id()))
    groups = groups_of(sets, cosine).join(sets.select("number", "copies", "vector"), "number")
    links = checkpointed(exact_links(groups, cosine))
    counts = links.groupBy(F.col("a").alias("number")).agg(F.sum("links").alias("links"))
    found = sets.drop("vector").join(counts, "number", "left").join(
        connected_components(links).withColumnRenamed("node", "number"), "number", "left").withColumn(
        "component", F.coalesce("component", "number"))
    lowest = found.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = found.join(lowest, "component").select(
        "hash_1", "hash_2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("hash_1")).alias("hash_1"), "hash_2")
    component = F.coalesce("component_id", "id")
    return rows.join(found, ["hash_1", "hash_2"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
