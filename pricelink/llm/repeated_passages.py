"""Removing passages that occur elsewhere, by longest-previous-factor arrays.

A suffix array of a whole corpus fits nowhere, so suffixes are first brought
together by content. Of each stretch of ``LENGTH`` bytes, the inner k-mer with
the least hash is its anchor, and equal stretches have equal anchors. Only
anchors that occur twice or more are followed up: each occurrence goes, with
the bytes around it that such a stretch can reach, to the task of its anchor.

There the suffixes at the anchors are sorted, once reading forwards and once
backwards, with the common length of neighbours. Stretches are equal where both
orders keep them together for as far as they reach. A stretch has a previous
factor of full length exactly when one of its equals starts at a smaller
position, and a later one when another starts at a greater one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelink.llm.checkpoints import stored
from pricelink.llm.texts import by_slice, mix, rolling_hashes, sliced, sliding_least, span_hashes, text_bytes
from pricelink.operators.ranking import with_rank

LENGTH, ANCHOR = 200, 32
#: Bytes that a stretch can have on either side of its anchor's start and end.
REACH = LENGTH - ANCHOR
SPAN = REACH + LENGTH
#: At least so many occurrences are sorted together; all those of an anchor always are.
SORTED_TOGETHER = 2_000


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions within their texts and hashes of all anchors, and their offsets by text."""
    data, offsets = text_bytes(texts)
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = rolling_hashes(data, ANCHOR)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    least = (sliding_least(ranked, REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(least), bool)  # stretches that end within the text they start in
    for end in offsets[1:].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    least = least[inside]
    found = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    bounds = np.searchsorted(found, offsets)
    return found - np.repeat(offsets[:-1], np.diff(bounds)), hashes[found], bounds


def find_anchors(texts: DataFrame) -> DataFrame:
    """The anchors of ``number, text``: ``number, position, key`` and ``around``.

    ``around`` is the hash of all bytes that a stretch with this anchor can hold.
    """
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(1))
        positions, hashes, bounds = anchors(batch.column(1))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        first = offsets[owner] + np.maximum(positions - REACH, 0)
        last = np.minimum(offsets[owner] + positions + LENGTH, offsets[owner + 1])
        around = mix(span_hashes(data, first, last) + np.minimum(positions, REACH).astype(np.uint64))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owner)), pa.array(positions, pa.int64()), pa.array(hashes.astype(np.int64)),
             pa.array(around.astype(np.int64))], names=["number", "position", "key", "around"])

    return texts.select("number", "text").mapInArrow(
        by_slice(find), "number long, position long, key long, around long")


def _surroundings(rows: DataFrame) -> DataFrame:
    """``key, number, position, low, high, piece`` for each anchor in ``compared`` of ``number, text``.

    The anchor starts at byte ``REACH`` of its piece; only bytes from ``low`` to
    ``high`` are text.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, positions, keys, low, high, pieces = [], [], [], [], [], []
        for row, (text, at, own_keys) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))):
            data = bytes(REACH) + text.encode() + bytes(LENGTH)
            owner += [row] * len(at)
            positions += at
            keys += own_keys
            low += [max(0, REACH - p) for p in at]
            high += [min(SPAN, len(data) - LENGTH - p) for p in at]
            pieces += [data[p:p + SPAN] for p in at]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), batch.column(0).take(pa.array(owner, pa.int64())),
             pa.array(positions, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
             pa.array(pieces, pa.binary())], names=["key", "number", "position", "low", "high", "piece"])

    return rows.select("number", "text", "compared.position", F.col("compared.key").alias("key")).mapInArrow(
        by_slice(cut), "key long, number long, position long, low int, high int, piece binary")


def _sorted_suffixes(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte rows, and how many bytes each shares with the one before it."""
    width = texts.shape[1]
    flat = texts.tobytes()
    rows = [flat[i:i + width] for i in range(0, len(flat), width)]
    order = np.array(sorted(range(len(rows)), key=rows.__getitem__))
    unequal = texts[order[1:]] != texts[order[:-1]]
    shared = np.where(unequal.any(axis=1), unequal.argmax(axis=1), width)
    return order, np.concatenate([[0], shared])


def repeated_starts(pieces: np.ndarray, low: np.ndarray, high: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which stretches of ``LENGTH`` bytes occur in another piece too, by piece and start.

    All pieces have their anchor at ``REACH`` and are in the order of their
    places in the corpus. With ``keep_first`` only earlier matches count.
    """
    ahead, ahead_shared = _sorted_suffixes(np.ascontiguousarray(pieces[:, REACH:]))
    back, back_shared = _sorted_suffixes(np.ascontiguousarray(pieces[:, REACH - 1::-1] if REACH else pieces[:, :0]))
    count = len(pieces)
    classes, other = np.empty(count, np.int64), np.empty(count, np.int64)
    found = np.zeros((count, REACH + 1), bool)
    for start in range(REACH + 1):
        classes[ahead] = np.cumsum(ahead_shared < start + ANCHOR)
        other[back] = np.cumsum(back_shared < REACH - start)
        real = np.flatnonzero((low <= start) & (start + LENGTH <= high))
        equal = (classes * (count + 1) + other)[real]
        order = np.argsort(equal, kind="stable")
        twin = equal[order[1:]] == equal[order[:-1]]
        found[real[order[1:]][twin], start] = True
        if not keep_first:
            found[real[order[:-1]][twin], start] = True
    return found


def _repeats(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Byte ranges ``number, first, last`` to remove, from the surroundings of anchors."""
    def flush(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).sort_by([("number", "ascending"), ("position", "ascending")]).combine_chunks()
        # Equal rows of one id bring their anchors more than once.
        again = [np.diff(rows[c].to_numpy(), prepend=-1) == 0 for c in ("number", "position")]
        again = again[0] & again[1]
        again[:1] = False
        rows = rows.filter(pa.array(~again)).combine_chunks()
        numbers, positions, low, high = (rows[c].to_numpy() for c in ("number", "position", "low", "high"))
        data = text_bytes(rows["piece"].combine_chunks().cast(pa.large_binary()))[0].reshape(-1, SPAN)
        found = repeated_starts(data, low, high, keep_first)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        _, end = np.nonzero(edge == -1)
        start = positions[row] - REACH
        return pa.RecordBatch.from_arrays([pa.array(numbers[row]), pa.array(start + first),
                                           pa.array(start + end - 1 + LENGTH)], names=["number", "first", "last"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in sliced(batches, "piece"):
            keys = batch.column(0).to_numpy()
            if sum(b.num_rows for b in waiting) >= SORTED_TOGETHER:
                # Everything up to the last change of anchor is complete.
                held = int(np.searchsorted(keys != waiting[-1].column(0)[-1].as_py(), True))
                waiting.append(batch.slice(0, held))
                if held < len(keys):
                    yield flush(waiting)
                    waiting = [batch.slice(held)]
            else:
                waiting.append(batch)
        if waiting:
            yield flush(waiting)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "number long, first long, last long")


def _without(rows: DataFrame) -> DataFrame:
    """``number, n_removed, n_spans, kept_sha256, kept`` of ``number, text, firsts, lasts``."""
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [], [], [], []
        for text, firsts, lasts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.bincount(firsts, minlength=len(data) + 1) - np.bincount(lasts, minlength=len(data) + 1)
            removed = np.cumsum(change[:-1]) > 0
            kept = data[~removed].tobytes()
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            for column, value in zip(out, (int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(out, kinds))],
                                          names=["number", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.select("number", "text", "firsts", "lasts").mapInArrow(
        by_slice(cut), "number long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _numbered(rows: DataFrame) -> DataFrame:
    """``id, number, text``: numbers in the order of the ids, which also tell several texts with one id apart."""
    lowest, highest = rows.agg(F.min("id"), F.max("id")).first()
    mark = F.xxhash64("text").bitwiseAND(F.lit(65535))
    if lowest is None or max(highest, -lowest) < 1 << 46:
        return rows.select("id", (F.col("id") * 65536 + mark).alias("number"), "text")
    # Larger ids leave no room for the mark, so their order is counted instead.
    key = F.struct("id", mark.alias("mark")).alias("key")
    ranks = with_rank(rows.where("id is not null").select(key).distinct(), [], "key", "number")
    return rows.select("id", "text", key).join(ranks, "key", "left").select("id", "number", "text")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   keep_first: bool = True) -> DataFrame:
    """Cut every byte covered by ``LENGTH`` bytes that also start elsewhere, in the same text or another.

    With ``keep_first`` the earliest copy (by id, then position) stays;
    otherwise all copies go. Matches are judged on the input.
    Columns: the id (a whole number), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256``, and ``kept``: the remaining bytes,
    null where nothing was removed. Null texts count as empty. Rows without an
    id are left as they are. Rows with equal id and text are copies like any others.
    """
    rows = _numbered(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    found = find_anchors(rows.where("number is not null")).repartition("key")
    anchor, same = Window.partitionBy("key"), Window.partitionBy("key", "around")
    found = (found.withColumn("turn", F.dense_rank().over(same.orderBy("number", "position")))
             .withColumn("last_turn", F.max("turn").over(same))
             .withColumn("differ", F.min("around").over(anchor) != F.max("around").over(anchor)))
    # All that surrounds such an anchor occurs elsewhere too, so no text is needed to tell.
    copied = F.col("turn") > 1 if keep_first else F.col("last_turn") > 1
    # Of anchors with equal surroundings, one is compared with those that differ.
    compared = F.col("differ") & (F.col("turn") == 1)
    wanted = found.where(copied | compared).groupBy("number").agg(
        F.collect_set(F.when(copied, F.col("position"))).alias("copied"),
        F.collect_set(F.when(compared, F.struct("position", "key"))).alias("compared"))
    chosen = stored(rows.drop("id").join(wanted, "number"))
    size = F.octet_length("text").cast("long")
    whole = chosen.select("number", F.explode("copied").alias("at"), size.alias("size")).select(
        "number", F.greatest(F.col("at") - REACH, F.lit(0)).alias("first"), F.least(F.col("at") + LENGTH, "size").alias("last"))
    ranges = _repeats(_surroundings(chosen), keep_first).union(whole).groupBy("number").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    cut = _without(chosen.select("number", "text").join(ranges, "number")).dropDuplicates(["number"])
    # Texts are compared once for all equal rows of an id; all of such a text is in the other rows too.
    equal = Window.partitionBy("number", "sha256")
    copy = F.row_number().over(equal.orderBy("id")) if keep_first else F.count("*").over(equal)
    rows = rows.select("id", "number", size.alias("n_bytes"), F.sha2("text", 256).alias("sha256")).withColumn(
        "gone", F.col("number").isNotNull() & (F.col("n_bytes") >= LENGTH) & (copy > 1))
    cut = rows.join(cut, "number", "left")
    for column, value in (("n_removed", F.col("n_bytes")), ("n_spans", F.lit(1).cast("long")),
                          ("kept_sha256", F.sha2(F.lit(""), 256)), ("kept", F.lit(b""))):
        cut = cut.withColumn(column, F.when(F.col("gone"), value).otherwise(F.col(column)))
    return cut.select(
        F.col("id").alias(id_column), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept")
