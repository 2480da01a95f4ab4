"""Near copies by the Jaccard similarity of word n-grams, each link checked exactly.

1. Texts with equal n-gram sets are one set from here on.
2. Sets that might be similar are brought together: they share a band of
   min-hashes, with enough bands that a pair at the very threshold is missed with
   a chance below ``MISSED``.
3. Within such a group, a T-occurrence search finds each set's partners: a set
   that shares T n-grams with the query must show up in the shorter inverted
   lists, since the L longest ones can account for L of them at most. Those lists
   are merged; the long ones are probed by binary search for the sets found, or
   merged too where that takes fewer steps.

Every pair of distinct sets in a group is decided, so links can be counted and
listed. Groups too large for one task are cut into blocks, and every pair of
blocks is searched. Counts are summed up where the links are found: a group of n
near copies has up to n * (n - 1) / 2 links, but only n rows leave the search
unless the pairs themselves are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import checkpointed
from pricelink.llm.components import connected_components
from pricelink.llm.texts import by_slice, hashed_words, mix, shingles, sliced

#: Chance to miss a pair exactly at the threshold; above it, far lower.
MISSED = 1e-7
#: Min-hashes in a band.
ROWS = 8
#: N-grams and sets that one search holds at most, of the two blocks together.
BLOCK_NGRAMS, BLOCK_SETS = 2_000_000, 8_000
#: Steps of merging that take as long as one binary search.
PROBE_STEPS = 30


def bands(percent: int) -> int:
    """How many bands keep the chance of a miss at ``percent`` similarity below ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS)))


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z in lower case."""
    hashes, bounds = shingles(*hashed_words(texts, lower=True), words)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def set_hash(ngrams: np.ndarray) -> int | None:
    """One signed 64-bit number for a set; none for an empty one."""
    return int(mix(mix(ngrams).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0]) if len(ngrams) else None


def _signatures(ngrams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash for each band of min-hashes of a set."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        least = np.minimum(least, (short[None, start:start + 1024] * factors[:, None]).min(axis=1))
    rows = mix(least.astype(np.uint64) + (np.arange(len(factors), dtype=np.uint64) << np.uint64(32)))
    return mix(rows.reshape(-1, ROWS).sum(axis=1, dtype=np.uint64))


def sketch_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, n, set_id, bands``: size and hash of each text's n-gram set, and its band hashes."""
    factors = mix(np.arange(1, ROWS * bands(percent) + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ngram_sets(batch.column(1), words)
        ids = [set_hash(s) for s in sets]
        signed = [_signatures(s, factors).astype(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in signed])]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(signed)))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                           pa.array(ids, pa.int64()), lists], names=["id", "n", "set_id", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(by_slice(sketch), f"id {kind}, n long, set_id long, bands array<long>")


def search_group(sets: list[np.ndarray], percent: int,
                 left: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each set's number with those of all earlier sets of ``percent`` similarity or more, if any.

    With ``left`` (true for the sets of one block), only pairs between the two
    blocks are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    ngrams, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")  # postings: by n-gram, then by set
    postings = number[order] * len(sets) + owner[order]
    members = owner[order]
    starts = np.searchsorted(number[order], np.arange(len(ngrams)))
    ends = starts.copy()  # each list ends before the query's own entry
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    share = percent / 100

    def merged(lists: np.ndarray, query: int) -> np.ndarray:
        lists = lists[ends[lists] > starts[lists]]
        if not len(lists):
            return np.zeros(query, np.int64)
        found = [members[a:b] for a, b in zip(starts[lists].tolist(), ends[lists].tolist())]
        return np.bincount(np.concatenate(found), minlength=query)

    for query, size in enumerate(sizes.tolist()):
        own = number[bounds[query]:bounds[query + 1]]
        lengths = ends[own] - starts[own]
        least = math.ceil(share * size - 1e-9)  # n-grams shared with any partner
        by_length = np.argsort(lengths, kind="stable")
        short, long = own[by_length[:size - least + 1]], own[by_length[size - least + 1:]]
        counts = merged(short, query)
        possible = (counts > 0) & (sizes[:query] >= share * size - 1e-9) & (size >= share * sizes[:query] - 1e-9)
        if left is not None:
            possible &= left[:query] != left[query]
        possible = np.flatnonzero(possible)
        if len(possible):
            shared = counts[possible]
            if PROBE_STEPS * len(possible) * len(long) < (ends[long] - starts[long]).sum():
                probes = long[:, None] * len(sets) + possible[None, :]
                at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
                shared = shared + (postings[at] == probes).sum(axis=0)
            else:
                shared = shared + merged(long, query)[possible]
            partners = possible[100 * shared >= percent * (size + sizes[possible] - shared)]
            if len(partners):
                yield query, partners
        ends[own] += 1


def _pairs(group: list[tuple], links: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """``a, b`` of every link, by set."""
    ids = np.array([r[2] for r in group])
    for query, partners in links:
        yield np.full(len(partners), ids[query]), ids[partners]


def _counts(group: list[tuple], links: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """``a, b, links`` of every linked set: one that it is connected to, and the texts in sets linked with it."""
    ids, copies = np.array([r[2] for r in group]), np.array([r[3] for r in group])
    root, count = np.arange(len(group)), np.zeros(len(group), np.int64)
    for query, partners in links:
        count[query] += copies[partners].sum()
        count[partners] += copies[query]
        joined = np.unique(np.append(root[partners], root[query]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(count)
    yield ids[linked], ids[root[linked]], count[linked]


def _search(texts: DataFrame, words: int, percent: int, listed: bool) -> DataFrame:
    """Links between similar sets: all ``a, b`` if ``listed``, else ``a, b, links`` as ``_counts`` has them.

    Rows of one search (``group, one, two``: a group and a pair of its blocks)
    follow each other, sorted by set; ``block`` says which of the two a row belongs to.
    """
    names, report = (["a", "b"], _pairs) if listed else (["a", "b", "links"], _counts)

    def flush(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys = [r[0] for r in rows]
        begin = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or keys[end] != keys[begin]:
                # Equal rows of one id bring their set more than once.
                group = [r for n, r in enumerate(rows[begin:end], begin) if n == begin or r[2] != rows[n - 1][2]]
                one, two = group[0][0][1:]
                left = np.array([r[1] == one for r in group]) if one != two else None
                for columns in report(group, search_group([r[4] for r in group], percent, left)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
                begin = end

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in sliced(batches):
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            if rows and keys[-1] != rows[-1][0]:
                # The rows gathered so far may end in a search that goes on here.
                whole = [r for r in rows if r[0] != keys[0]]
                if whole:
                    yield from flush(whole)
                    rows = rows[len(whole):]
            # Of several texts with one id, only that whose set is meant.
            rows += [row for row in zip(keys, *(batch.column(i).to_pylist() for i in (3, 4, 5)),
                                        ngram_sets(batch.column(6), words)) if set_hash(row[4]) == row[2]]
        if rows:
            yield from flush(rows)

    return texts.mapInArrow(search, ", ".join(f"{name} long" for name in names))


def _candidates(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """The searches to make, with the texts of their sets, from ``id, text`` and their sketches."""
    sets = sketches.where("n > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.max("n").alias("n"), F.count("*").alias("copies"))
    first = sketches.where("n > 0").join(sets.select("set_id", "id"), ["set_id", "id"]).select(
        "set_id", F.posexplode("bands").alias("band", "key"))
    together = first.groupBy("band", "key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("top"))
    candidates = first.join(together.where("b <> top"), ["band", "key"]).select(F.col("set_id").alias("a"), "b")
    groups = checkpointed(connected_components(candidates).select(
        F.col("node").alias("set_id"), F.col("component").alias("group")).join(sets, "set_id"))
    sizes = groups.groupBy("group").agg(F.greatest(F.ceil(2 * F.sum("n") / BLOCK_NGRAMS),
                                                   F.ceil(2 * F.count("*") / BLOCK_SETS)).alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")).cast("int"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    searches = groups.join(sizes, "group").withColumn("block", block).select(
        "id", "set_id", "copies", "group", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "id", "set_id", "copies", "group", F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"), "block")
    return (rows.join(searches, "id").repartition("group", "one", "two")
            .sortWithinPartitions("group", "one", "two", "set_id")
            .select("group", "one", "two", "block", "set_id", "copies", "text"))


def linked_pairs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                 percent: int = 80) -> DataFrame:
    """Every link that ``link_near_copies`` counts, as the columns ``a`` and ``b``: two ids, the lower one first.

    A group of n near copies can have n * (n - 1) / 2 of them. Rows without an
    id are left out; links between rows with the same id too.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = checkpointed(sketch_sets(rows, words, percent))
    ids = sketches.where("n > 0 and id is not null").select("set_id", "id").distinct()
    links = _search(_candidates(rows, sketches), words, percent, listed=True)
    one, two = (ids.select(F.col("set_id").alias(side), F.col("id").alias(f"id_{side}")) for side in "ab")
    similar = links.join(one, "a").join(two, "b").where("id_a <> id_b")
    equal = one.join(two, F.col("a") == F.col("b")).where("id_a < id_b")
    return similar.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).union(
        equal.select("id_a", "id_b")).distinct()


def link_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The group of near copies of every text, by links of ``percent`` similarity or more.

    Columns: the id, ``n_shingles`` (distinct runs of ``words`` words, A-Z in
    lower case; a shorter text is one run), ``component_id``, the lowest id
    that links lead to, itself included, and ``n_links``, the number of other
    rows whose texts are that similar. Texts without words are linked with
    nothing. Rows with the same id are each grouped by their own text; rows
    without an id join only groups of equal texts.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = checkpointed(sketch_sets(rows, words, percent))
    links = checkpointed(_search(_candidates(rows, sketches), words, percent, listed=False))
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    sets = sketches.where("n > 0").groupBy("set_id").agg(F.min("id").alias("lowest"), F.count("*").alias("copies"))
    sets = sets.join(linked, "set_id", "left").join(counts, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = sets.groupBy("component").agg(F.min("lowest").alias("lowest"))
    sets = sets.drop("lowest").join(lowest, "component").select(
        "set_id", "lowest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.select("id", "n", "set_id").join(sets, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("lowest", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
