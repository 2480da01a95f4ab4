"""Extracted JSON records as one table of fields, whatever their structure."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Fields that a task gathers before it hands them on.
FIELDS_AT_ONCE = 20_000


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_no_constant)


def _readable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which no UTF-8 text can hold, as U+FFFD."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def fields(payload: str | None) -> Iterator[tuple[str, str, str | None, float | None]]:
    """Each value of a JSON text as ``path, kind, text, number``, in no particular order."""
    try:
        waiting = [("", _DECODER.decode(payload or ""))]
    except (ValueError, RecursionError):
        yield "", "invalid", None, None
        return
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting += [(f"{path}/{_readable(key).replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/{n}", v) for n, v in enumerate(value)]
        elif isinstance(value, str):
            yield path, "string", _readable(value), None
        elif isinstance(value, bool):
            yield path, "boolean", str(value).lower(), None
        elif value is None:
            yield path, "null", None, None
        else:
            yield path, "number", None, value


def record_fields(records: DataFrame) -> DataFrame:
    """One row for each string, number, boolean or null in the ``payload`` of ``records``.

    ``path`` leads to the value by object keys and list positions, each after a ``/``
    (inside a key ``~`` is ``~0`` and ``/`` is ``~1``). A payload that is missing, isn't valid JSON or is
    nested too deeply for Python's reader gives one row of kind ``invalid``.
    """
    schema = pa.schema([("id", pa.string()), ("entity", pa.string()), ("path", pa.string()), ("kind", pa.string()),
                        ("text", pa.string()), ("number", pa.float64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for record_id, entity, payload in zip(*(column.to_pylist() for column in batch.columns)):
                for field in fields(payload):
                    rows.append((record_id, entity, *field))
                    if len(rows) == FIELDS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return records.select("id", "entity", "payload").mapInArrow(
        apply, "id string, entity string, path string, kind string, text string, number double")
