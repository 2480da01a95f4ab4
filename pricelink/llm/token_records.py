"""Token ids as framed binary records, with a separate index of their offsets.

A record is the payload's length (8 bytes), a masked checksum of the length
(4), the payload, and a masked checksum of the payload (4), all little-endian.
The payload holds one text's ids, 2 bytes each where the vocabulary allows it,
else 4. The checksum is zlib's CRC-32, rotated and shifted so that a record
that itself holds checksums doesn't weaken it.

The index is a Parquet table with each record's file and offset: a reader can
take records in any order without scanning the files, and files left by a lost
task are never named in it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelink.llm.bpe import encoder, vocabulary_path
from pricelink.llm.texts import sliced

HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
INDEX = "index.parquet"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    size = len(payload)
    return (HEADER.pack(size, masked_checksum(struct.pack("<Q", size))) + payload
            + FOOTER.pack(masked_checksum(payload)))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` where a checksum is wrong."""
    size, check = HEADER.unpack_from(record)
    payload = record[HEADER.size:HEADER.size + size]
    if (check != masked_checksum(record[:8]) or len(record) != size + HEADER.size + FOOTER.size
            or FOOTER.unpack_from(record, HEADER.size + size)[0] != masked_checksum(payload)):
        raise ValueError("damaged record")
    return payload


def write_token_records(docs: DataFrame, folder: str, end_id: int, id_column: str = "doc_id",
                        text_column: str = "text", vocabulary: str | None = None) -> None:
    """Encode every text and write its ids under ``folder`` in ascending order of id.

    ``end_id`` closes each text's ids. A null text has only that id. Rows
    without an id come first; rows with the same id are ordered by text.
    ``folder`` must be new, and reachable by all executors.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary_path(vocabulary))
        kind = "<u2" if max(words.size - 1, end_id) < 1 << 16 else "<u4"
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        for batch in sliced(batches):
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            sizes, counts = [], []
            for packed in words.encode([t or "" for t in batch.column(1).to_pylist()]):
                ids = np.append(np.frombuffer(packed, "<u4"), np.uint32(end_id)).astype(kind)
                record = frame(ids.tobytes())
                out.write(record)
                sizes.append(len(record))
                counts.append(len(ids))
            ends, tokens = np.cumsum([offset, *sizes]), np.cumsum([before, *counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(sizes), pa.int32()), pa.array([name] * len(sizes)),
                 pa.array(ends[:-1], pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(tokens[:-1], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([int(kind[-1])] * len(sizes), pa.int32())],
                names=["id", "part", "file", "offset", "size", "first", "n_tokens", "width"])
            offset, before = int(ends[-1]), int(tokens[-1])
        if out is not None:
            out.close()

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, f"id {id_type}, part int, file string, offset long, size long, "
                        "first long, n_tokens long, width int")
     .write.parquet(os.path.join(folder, INDEX)))


def read_token_records(spark: SparkSession, folder: str, order: str | None = None) -> DataFrame:
    """Read records back through the index, checking both checksums of each.

    Columns: ``id``, ``start`` (ids in all records before this one) and ``ids``
    (packed little-endian 32-bit integers). With ``order="shuffled"`` the index
    is shuffled first, so each task reads records from all over the files.
    """
    index = spark.read.parquet(os.path.join(folder, INDEX))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    rows = index.join(files, "part").select(
        "id", (F.col("base") + F.col("first")).alias("start"), "file", "offset", "size", "width")
    if order == "shuffled":
        rows = rows.repartition(F.xxhash64("id", "file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                packed = []
                for file, offset, size, width in zip(*(part.column(i).to_pylist() for i in range(2, 6))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    payload = unframe(source.read_at(size, offset))
                    packed.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(packed, pa.binary())],
                                                 names=["id", "start", "ids"])

    return rows.mapInArrow(read, f"id {index.schema['id'].dataType.simpleString()}, start long, ids binary")
