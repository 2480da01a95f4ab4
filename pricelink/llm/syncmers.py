"""Document fingerprints from closed syncmers.

A stretch of ``LENGTH`` bytes is an anchor when the smallest hash among its
inner stretches of ``INNER`` bytes lies at one of its two ends. That depends on
the stretch alone, never on its surroundings, so the same passage has the same
anchors in every text and an edit disturbs only anchors that overlap it.

A fingerprint holds all anchors of a text with their positions, so a passage that
two texts share can be found and placed in both, however long they are. The
likeness of two fingerprints is the share of anchors that their texts have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricelink.llm.texts import by_slice, rolling_hashes, sliding_least, span_hashes, text_bytes

LENGTH, INNER = 20, 10


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions (in all texts together) and hashes of all anchors, and their offsets by text.

    A text without any, as those shorter than ``LENGTH`` are, has one anchor: itself. An empty one has none.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    found = np.zeros(0, np.int64)
    if len(data) >= LENGTH:
        inner, span = rolling_hashes(data, INNER), LENGTH - INNER + 1
        least = sliding_least(inner, span)
        edge = (inner[:len(least)] == least) | (inner[span - 1:] == least)
        found = np.flatnonzero(edge)
        found = found[found + LENGTH <= offsets[np.searchsorted(offsets, found, "right")]]
    anchored = np.bincount(np.searchsorted(offsets, found, "right") - 1, minlength=len(sizes)) > 0
    short = np.flatnonzero((sizes > 0) & ~anchored)
    position = np.concatenate([found, offsets[short]])
    end = np.concatenate([found + LENGTH, offsets[short + 1]])
    order = np.argsort(position, kind="stable")
    position, end = position[order], end[order]
    return position, span_hashes(data, position, end), np.searchsorted(position, offsets)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; empty without text.

    Each anchor, from first to last, has 16 hexadecimal digits: 8 for its byte
    position in the text and 8 for its hash.
    """
    positions, hashes, bounds = anchors(texts)
    starts = text_bytes(texts)[1][:-1]
    pairs = np.empty((len(hashes), 2), ">u4")
    pairs[:, 0] = positions - np.repeat(starts, np.diff(bounds))
    pairs[:, 1] = hashes >> np.uint64(32)
    return [pairs[start:end].tobytes().hex() for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def read_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of all anchors in a fingerprint."""
    pairs = np.frombuffer(bytes.fromhex(fingerprint), ">u4").reshape(-1, 2).astype(np.uint32)
    return pairs[:, 0], pairs[:, 1]


def _share(one: str | None, two: str | None) -> float | None:
    """The share of distinct anchors that two fingerprints have in common."""
    if one is None or two is None:
        return None
    if one == two:
        return 1.0
    both = np.sort(np.concatenate([np.unique(read_fingerprint(side)[1]) for side in (one, two)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def fingerprints(docs: DataFrame, columns: dict[str, str],
                 compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint, under the new name.

    All other columns are kept. Null texts count as empty; equal texts have
    equal fingerprints. ``compared`` names columns to add, each the ``likeness``
    of two of the new fingerprints, without moving these to another function.
    """
    compared = compared or {}
    others = [c for c in docs.columns if c not in columns]
    rows = docs.select(*others, *columns)

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [batch.column(i) for i in range(len(others))]
        made = {name: fingerprint_texts(batch.column(len(others) + i)) for i, name in enumerate(columns.values())}
        near = [pa.array(map(_share, made[a], made[b]), pa.float64()) for a, b in compared.values()]
        return pa.RecordBatch.from_arrays(kept + [pa.array(m, pa.string()) for m in made.values()] + near,
                                          names=others + [*made, *compared])

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
                       + [f"`{c}` string" for c in columns.values()] + [f"`{c}` double" for c in compared])
    return rows.mapInArrow(by_slice(replace, next(iter(columns))), schema)


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([_share(a, b) for a, b in zip(left, right)], dtype="float64")


def likeness(left: Column, right: Column) -> Column:
    """How much of two texts' distinct anchors is common, from their fingerprints: 0 to 1.

    Two empty texts are alike, an empty and another one are not.
    """
    return _likeness(left, right)
