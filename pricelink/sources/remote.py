"""Requests to remote services from inside Spark tasks.

A *transport* is a picklable callable that performs one read-only request
and returns ``(status, body)``; credentials and host names live inside it,
never in a column. Requests run in ``mapInPandas`` tasks, a bounded number
of chunks per task; Spark may rerun a task, so only reads are ever sent and
results are stored once by the caller.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = ("entity string, business_unit string, chunk_no int, page_offset int, "
               "n_records int, record_ids array<string>, items array<string>, body string")
SERIES_SCHEMA = "mnemonic string, status int, html string, error string"
# Pages, and about how many characters of them, a task hands to Spark at a time; bounds the memory of long requests.
FLUSH_PAGES = 64
FLUSH_CHARS = 4_000_000


class RemoteError(RuntimeError):
    """The service answered with something other than a success."""


_DECODER = json.JSONDecoder()


def _skip(text: str, i: int) -> int:
    while i < len(text) and text[i] in " \t\r\n":
        i += 1
    return i


def raw_items(text: str, path: list[str]) -> list[str] | None:
    """The exact text of each element of the array at ``path``; None if absent.

    Values are located with the standard decoder and sliced out of the
    original text, so every element keeps its bytes exactly.
    """
    i = _skip(text, 0)
    for key in path:
        if i >= len(text) or text[i] != "{":
            return None
        i = _skip(text, i + 1)
        found = False
        while i < len(text) and text[i] != "}":
            name, i = _DECODER.raw_decode(text, i)
            i = _skip(text, i)
            if text[i] != ":":
                return None
            i = _skip(text, i + 1)
            if name == key:
                found = True
                break
            _, i = _DECODER.raw_decode(text, i)
            i = _skip(text, i)
            if i < len(text) and text[i] == ",":
                i = _skip(text, i + 1)
        if not found:
            return None
    if i >= len(text) or text[i] != "[":
        return None
    items = []
    i = _skip(text, i + 1)
    while i < len(text) and text[i] != "]":
        _, end = _DECODER.raw_decode(text, i)
        items.append(text[i:end])
        i = _skip(text, end)
        if i < len(text) and text[i] == ",":
            i = _skip(text, i + 1)
    return items


def list_path(entity: str) -> list[str]:
    """Where an answer holds its records: ``data.<entity lower-cased>s.list``."""
    return ["data", f"{entity.lower()}s", "list"]


def _call(transport, attempts: int, backoff: float, *args):
    for attempt in range(attempts):
        try:
            return transport(*args)
        except (ConnectionError, TimeoutError):
            if attempt == attempts - 1:
                raise
            time.sleep(backoff * (2 ** attempt))
    raise AssertionError("unreachable")


def _pages_of(transport, page_size: int, attempts: int, backoff: float):
    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered: list[dict] = []
        chars = 0
        for batch in batches:
            for req in batch.itertuples(index=False):
                ids = None if req.ids is None else list(req.ids)
                # One of several lanes through the same pages: every lane ends at its own empty page.
                offset, step, last = int(req.lane) * page_size, int(req.lanes) * page_size, None
                while True:
                    status, body = _call(transport, attempts, backoff, req.entity, ids,
                                         page_size, offset)
                    if status != 200:
                        raise RemoteError(f"status {status} for {req.entity} chunk "
                                          f"{req.chunk_no} at offset {offset}")
                    items = raw_items(body or "", list_path(req.entity))
                    if items is None:
                        raise RemoteError(f"no record list in the answer for {req.entity}")
                    if not items:
                        break
                    if items == last:
                        raise RemoteError(f"the same page again for {req.entity} chunk "
                                          f"{req.chunk_no} at offset {offset}")
                    last = items
                    ids_seen = [json.loads(x).get("id") if x.startswith("{") else None
                                for x in items]
                    buffered.append({
                        "entity": req.entity, "business_unit": req.business_unit,
                        "chunk_no": int(req.chunk_no), "page_offset": offset,
                        "n_records": len(items), "record_ids": ids_seen,
                        "items": items, "body": body})
                    chars += len(body)
                    if len(buffered) >= FLUSH_PAGES or chars >= FLUSH_CHARS:
                        yield pd.DataFrame(buffered)
                        buffered, chars = [], 0
                    offset += step
        if buffered:
            yield pd.DataFrame(buffered)
    return pages


def fetch_paginated(requests: DataFrame, transport: Callable, page_size: int,
                    tasks: int | None = None,
                    attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """Page through the service for every request until an empty page.

    ``requests`` has ``entity``, ``business_unit``, ``chunk_no`` and
    ``ids`` (null for an unfiltered request). Offsets are 0, ``page_size``,
    ``2 * page_size``, ...; a short page does not stop paging, only an
    empty one does. Every non-empty page is one output row. A non-200
    answer, or one without the record list, fails the run; so does a service
    that gives the same page twice in a row. The requests are spread over
    ``tasks`` tasks, by default as many as a shuffle has.

    A request without ids may have any number of pages, and nobody knows how many
    before the last. It is shared out: task k of n fetches pages k, k + n,
    k + 2n, ... until an empty one.
    """
    tasks = tasks or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = F.when(F.col("ids").isNull(), F.lit(tasks)).otherwise(1)
    shared = requests.withColumn("lanes", lanes).withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    return shared.repartition(tasks).mapInPandas(_pages_of(transport, page_size, attempts, backoff), PAGE_SCHEMA)


def with_request_counts(pages: DataFrame) -> DataFrame:
    """Adds ``n_requests``: the pages of a request with ids plus the final empty one."""
    counts = (pages.groupBy("entity", "business_unit", "chunk_no")
              .agg((F.count(F.lit(1)) + 1).cast("int").alias("n_requests")))
    return pages.join(counts, ["entity", "business_unit", "chunk_no"])


def store_pages(pages: DataFrame, path: str, run_id: str) -> None:
    """Store each non-empty page unchanged, by entity, business unit, run, chunk and offset.

    A rerun with the same ``run_id`` replaces only that run's pages.
    """
    (pages.withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("entity", "business_unit", "run_id").parquet(path))


def _series_of(transport, url_template: str, attempts: int, backoff: float):
    def one(mnemonic: str) -> dict:
        try:
            status, page = _call(transport, attempts, backoff, url_template.format(mnemonic=mnemonic))
            error = None if status == 200 else f"status {status}"
        except (ConnectionError, TimeoutError) as exc:
            status, page, error = None, None, str(exc)
        return {"mnemonic": mnemonic, "status": status, "html": page, "error": error}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), FLUSH_PAGES):
                yield pd.DataFrame([one(mnemonic) for mnemonic in batch["mnemonic"][start:start + FLUSH_PAGES]])
    return fetch


def fetch_series_pages(series: DataFrame, transport: Callable, url_template: str,
                       tasks: int | None = None, attempts: int = 3,
                       backoff: float = 0.5) -> DataFrame:
    """Fetch one page per requested series, in parallel tasks.

    ``series`` has a ``mnemonic`` column. Returns status, page and error per
    series; a failed fetch is a row, not a failure of the job. The series are spread
    over ``tasks`` tasks, by default as many as a shuffle has.
    """
    tasks = tasks or int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(tasks).mapInPandas(_series_of(transport, url_template, attempts, backoff),
                              SERIES_SCHEMA)
