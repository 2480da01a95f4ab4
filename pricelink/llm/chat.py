"""Conversations as marked-up training texts with a loss mask, assembled column-wise.

Each turn becomes ``<turn ROLE>``, a line feed, its text, ``</turn>`` and a
line feed. A text that holds one of these marks gets a backslash after the
``<``, which reading takes out again. The loss mask covers the assistant's texts.

The bytes of a whole slice of turns are put together at once: the lengths of
all segments give each its place, and one gather copies headers and texts into
a single buffer allocated for the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.llm.texts import SLICE_BYTES, sliced, text_bytes

MARK, ESCAPED = r"<(\\*)(/?turn)", re.compile(r"<\\(\\*)(/?turn)")
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)</turn>\n", re.DOTALL)
CLOSING = b"</turn>\n"
LEARNED_ROLE = "assistant"


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


def _role_name(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], header)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """All turns as one buffer, and the offsets of their 3 segments: header, text, closing."""
    names = pc.replace_substring(pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")
    headers, header_at = text_bytes(pc.binary_join_element_wise("<turn ", names, ">\n", ""))
    bodies, body_at = text_bytes(pc.replace_substring_regex(pc.fill_null(texts, ""), MARK, r"<\\\1\2"))
    source = np.concatenate([headers, bodies, np.frombuffer(CLOSING, np.uint8)])
    starts = np.column_stack([header_at[:-1], body_at[:-1] + len(headers),
                              np.full(len(texts), len(headers) + len(bodies))]).ravel()
    sizes = np.column_stack([np.diff(header_at), np.diff(body_at),
                             np.full(len(texts), len(CLOSING))]).ravel()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    result = pa.allocate_buffer(int(offsets[-1]))
    gather = np.repeat(starts - offsets[:-1], sizes)
    gather += np.arange(offsets[-1])
    np.take(source, gather, out=np.frombuffer(result, np.uint8))
    return result, offsets


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in slices that end with a conversation; only one above ``SLICE_BYTES`` is cut."""
    rest = None
    for batch in sliced(batches):
        rows = pa.Table.from_batches([rest, batch] if rest else [batch]).combine_chunks().to_batches()[0]
        ids = rows.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
        last = int(np.argmax(ids == ids[-1]))
        if last:
            yield rows.slice(0, last)
            rest = rows.slice(last)
        elif (pc.sum(pc.binary_length(rows.column("text"))).as_py() or 0) > SLICE_BYTES:
            yield rows
            rest = None
        else:
            rest = rows
    if rest:
        yield rest


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as formatted conversations.

    Columns: ``conv_id``, ``part``, ``formatted``, and the byte ranges of the
    loss mask as ``loss_starts`` and ``loss_ends``. A conversation with more than
    ``SLICE_BYTES`` of text may have several parts, numbered in ascending order, so that
    it need not fit into one task; any other has one. An empty table gives no rows. Turns with the same number are ordered by role and text; null
    roles and texts count as empty; turns without ``conv_id`` form one conversation.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in _conversations(batches):
            ids = batch.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            buffer, offsets = assemble(batch.column(1), batch.column(2))
            bounds = offsets[np.append(3 * first, len(offsets) - 1)].astype(np.int32)
            formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), buffer)
            learned = np.flatnonzero(pc.fill_null(pc.equal(batch.column(1), LEARNED_ROLE), False)
                                     .to_numpy(zero_copy_only=False))
            owner = np.searchsorted(first, learned, "right") - 1
            lists = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32())
            spans = [pa.ListArray.from_arrays(lists, pa.array(offsets[3 * learned + side] - bounds[owner], pa.int64()))
                     for side in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first)), pa.array(part + np.arange(len(first)), pa.int64()),
                 formatted, *spans], names=["conv_id", "part", "formatted", "loss_starts", "loss_ends"])
            part += len(first)

    kind = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.select("conv_id", "turn", "role", "text")
    long = (turns.groupBy("conv_id").agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") > SLICE_BYTES)
            .select(F.col("conv_id").alias("long_id"), F.lit(True).alias("is_long")))
    # Only the turns of a long conversation are dealt out to several tasks.
    rows = (turns.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
            .repartitionByRange("conv_id", F.when(F.col("is_long"), F.col("turn")), F.when(F.col("is_long"), F.col("role")))
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return rows.mapInArrow(apply, f"conv_id {kind}, part long, formatted string, "
                                  "loss_starts array<long>, loss_ends array<long>")


class _Digest:
    """Running digests of one conversation, part by part."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.told, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, starts: list[int], ends: list[int]) -> None:
        self.chars += len(formatted)
        for turn in TURN.finditer(formatted):
            self.turns += 1
            self.told.update(f"{_role_name(turn[1])}\n{unescape(turn[2])}\n".encode())
        data = formatted.encode()
        for start, end in zip(starts, ends):
            text = unescape(data[start:end].decode())
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def values(self) -> tuple:
        return (self.turns, self.told.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each with digests of turns and of the loss text.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` the texts under the loss mask. Parts are read in order, a
    few at a time, so a conversation of any length needs little memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

        for batch in sliced(batches, "formatted"):
            id_type = batch.schema.field(0).type
            for conv_id, text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, *digest.values()))
                    current, digest = conv_id, _Digest()
                digest.add(text, starts, ends)
            if done:
                yield rows(done)
                done = []
        if digest is not None:
            yield rows([(current, *digest.values())])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rows.mapInArrow(apply, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
