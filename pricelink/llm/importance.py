"""Quality by importance resampling: how much likelier is a text among good ones?

Two generative models count hashed n-grams: one over texts labelled good, one
over the whole corpus. The log ratio of a text's probabilities is its weight.
Adding Gumbel noise to the weights and keeping the highest ``k`` draws texts
without replacement in proportion to their weights.

Tokens are runs of letters and digits, and runs of other characters. Besides
single tokens and pairs, the models count whether a token repeats the one before
it and whether a run of five tokens occurred earlier in the text, since hashing
alone can't tell a repeated rare pair from two new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricelink.llm.checkpoints import checkpointed
from pricelink.llm.texts import is_space, mix, sliced, span_hashes, text_bytes

#: Hash buckets of the n-gram counts; the last four count repeats. Few enough that the
#: n-grams of one text hardly move the counts that weigh it, even in a small corpus.
BUCKETS = 1 << 12
RUN = 5
#: At most this many labelled texts are used to fit the model of good ones and the cut.
LABELLED_ROWS = 20_000
_SMOOTH = 1.0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, lower case for A-Z, and their offsets by text."""
    data, offsets = text_bytes(texts)
    lower = data | np.uint8(32)
    letter = ((lower - np.uint8(97)) < np.uint8(26)) | ((data - np.uint8(48)) < np.uint8(10)) | (data > 127)
    data = np.where((data - np.uint8(65)) < np.uint8(26), lower, data)
    kind = np.where(is_space(data), 0, 1 + letter).astype(np.int8)
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and the number of the text that it comes from."""
    tokens, offsets = _tokens(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    room = np.uint64(BUCKETS - 4)
    same_text = text_of[1:] == text_of[:-1]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])[same_text]
    again = (tokens[1:] == tokens[:-1])[same_text]
    runs, run_text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(tokens) >= RUN:
        size = len(tokens) - RUN + 1
        runs = sum(tokens[i:i + size] * mix(np.array([i + 1], np.uint64)) for i in range(RUN))
        inside = text_of[:size] == text_of[RUN - 1:]
        runs, run_text = mix(runs)[inside], text_of[:size][inside]
        order = np.argsort(mix(runs + run_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
        seen = np.zeros(len(runs), bool)
        seen[order[1:]] = (runs[order[1:]] == runs[order[:-1]]) & (run_text[order[1:]] == run_text[order[:-1]])
        runs = seen
    buckets = np.concatenate([(tokens % room).astype(np.int64), (pairs % room).astype(np.int64),
                              BUCKETS - 4 + again, BUCKETS - 2 + runs.astype(np.int64)])
    return buckets, np.concatenate([text_of, text_of[1:][same_text], text_of[1:][same_text], run_text])


def ngram_counts(docs: DataFrame, text_column: str, good: str) -> pd.DataFrame:
    """Counts of each bucket over all rows (``n``) and over rows where ``good`` is true (``n_good``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in sliced(batches):
            buckets, text_of = features(batch.column(0))
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[chosen[text_of]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)],
                                         names=["bucket", "n", "n_good"])

    rows = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(good), F.lit(False)).alias("good"))
    partial = rows.mapInArrow(count, "bucket long, n long, n_good long")
    return partial.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toPandas()


def fit_ratios(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               label_column: str = "quality", rows: int = LABELLED_ROWS) -> np.ndarray:
    """The log ratio of each n-gram bucket's share in good texts to its share in all texts.

    ``labels`` holds 1 for a good text. A sample of at most ``rows`` labels,
    chosen by hash of the id, picks the good texts; the whole corpus is counted.
    """
    chosen = sampled_labels(labels, id_column, label_column, rows).where("label = 1").select(
        F.col("id").alias(id_column), F.lit(True).alias("good_"))
    counted = ngram_counts(docs.join(F.broadcast(chosen), id_column, "left"), text_column, "good_")
    counts = np.zeros((2, BUCKETS))
    if len(counted):
        counts[:, counted["bucket"].to_numpy()] = counted[["n", "n_good"]].to_numpy().T
    if not counts[1].any():
        return np.zeros(BUCKETS)
    shares = (counts + _SMOOTH) / (counts.sum(axis=1, keepdims=True) + _SMOOTH * BUCKETS)
    return np.log(shares[1]) - np.log(shares[0])


def sampled_labels(labels: DataFrame, id_column: str, label_column: str, rows: int) -> DataFrame:
    """At most ``rows`` labels as ``id, label``: the same ones on every run."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    return known.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(rows)


def weigh(docs: DataFrame, ratios: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``weight_``, the log ratio of the whole text's probabilities (no text: 0)."""
    at = docs.columns.index(text_column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_column):
            buckets, text_of = features(batch.column(at))
            weights = np.bincount(text_of, ratios[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights)],
                                             names=[*batch.schema.names, "weight_"])

    return docs.mapInArrow(apply, StructType([*docs.schema.fields, StructField("weight_", DoubleType())]))


def gumbel(id_column: str, seed: int):
    """Gumbel noise that depends on the row's id only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from bad labelled texts with the lowest sum of error rates.

    Without texts of both kinds there is nothing to part: minus infinity.
    """
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    # Errors if everything from position i on is kept.
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    possible = np.flatnonzero(np.concatenate([[True], weights[1:] > weights[:-1], [True]]))
    errors = (lost + passed)[possible]
    tied = possible[errors <= errors.min() + 1e-12]
    at = int(tied[len(tied) // 2])
    if at == 0:
        return float("-inf")
    return float(weights[-1]) + 1 if at == len(weights) else float(weights[at - 1] + weights[at]) / 2


class Sampler:
    """A fitted selection: the n-gram ratios and the noisy weight that the last chosen text has."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "quality", rows: int = LABELLED_ROWS, seed: int = 5):
        """Fit on ``docs``, with ``labels`` of 1 (good) and 0 for some of them.

        ``k`` is the number of texts whose weight is above the cut that parts
        the labelled sample best. Without labels of both kinds all are chosen.
        """
        self.id_column, self.text_column, self.seed = id_column, text_column, seed
        self.ratios = fit_ratios(docs, labels, id_column, text_column, label_column, rows)
        self.weights = checkpointed(self._keyed(docs.select(id_column, text_column)).drop(text_column))
        sample = sampled_labels(labels, id_column, label_column, rows)
        known = self.weights.join(F.broadcast(sample), F.col(id_column) == F.col("id")).select(
            "weight_", "label").limit(rows).toPandas()
        cut = best_cut(known["weight_"].to_numpy(float), known["label"].to_numpy() == 1)
        share, = self.weights.agg(F.avg((F.col("weight_") > cut).cast("double"))).first()
        self.threshold = float("-inf")
        if share is not None and share < 1:
            self.threshold, = self.weights.agg(F.percentile_approx("key_", 1 - share, 100_000)).first()

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return weigh(docs, self.ratios, self.text_column).withColumn(
            "key_", F.col("weight_") + gumbel(self.id_column, self.seed))

    def verdicts(self) -> DataFrame:
        """Id, ``log_ratio`` and ``kept`` of every fitted text."""
        return self.weights.select(self.id_column, F.col("weight_").alias("log_ratio"),
                                   (F.col("key_") >= self.threshold).alias("kept"))

    def choose(self, docs: DataFrame) -> DataFrame:
        """The chosen rows of ``docs``, unchanged."""
        names = [f"own_{c}" if c in ("weight_", "key_") else c for c in docs.columns]
        chosen = self._keyed(docs.toDF(*names)).where(F.col("key_") >= self.threshold)
        return chosen.select(*names).toDF(*docs.columns)
