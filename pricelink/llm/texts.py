"""Helpers for text columns inside Arrow tasks: bounded slices and hashed words.

Texts are handled as one byte buffer per slice, so the work on words is a few
array operations, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def by_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"):
    """A ``mapInArrow`` function that applies ``function`` to bounded slices."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            yield function(batch)
    return apply


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets of each (null: empty)."""
    if not pa.types.is_large_binary(texts.type):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd 64-bit number and of its inverse, up to ``length``."""
    if len(_powers[0]) < length:
        size = 1 << int(length - 1).bit_length()
        for slot, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers[0][:length], _powers[1][:length]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes.

    Prefix sums of byte times position weight give any span's polynomial hash
    by one subtraction, then a multiplication moves it to a common origin.
    """
    weights, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every stretch of ``size`` bytes; the same numbers as ``span_hashes`` gives."""
    weights, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights[:-1], out=sums[1:])
    hashes = sums[size:] - sums[:-size]
    hashes *= inverse[:len(hashes)]
    return mix(hashes)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """True for blanks and the control characters from tab to carriage return."""
    return (data == 32) | ((data - np.uint8(9)) < np.uint8(5))


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the word offsets of each text.

    Words are runs of anything but ASCII white space; ``lower`` folds A-Z.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = data + ((data - np.uint8(65)) < np.uint8(26)).astype(np.uint8) * np.uint8(32)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and their offsets for each text.

    A text with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(counts)), per_text)
    position = np.arange(bounds[-1]) - bounds[text_of] + offsets[text_of]
    length = np.minimum(counts, size)[text_of]
    total = mix(length.astype(np.uint64))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        factor = mix(np.array([2 * step + 1], np.uint64)) | np.uint64(1)
        total = total + np.where(step < length, padded[position + step], np.uint64(0)) * factor
    return mix(total), bounds
