"""Paging through a remote service, with a made-up one that answers from memory."""

from __future__ import annotations

import json

import pandas as pd
from pyspark import TaskContext

from pricelink.sources import remote


def service(entity, ids, limit, offset):
    """Made-up records that tell which task asked for them."""
    task = TaskContext.get().partitionId()
    held = [{"id": str(n), "task": task} for n in range(23) if ids is None or str(n) in ids]
    return 200, json.dumps({"data": {f"{entity.lower()}s": {"list": held[offset:offset + limit]}}})


def test_one_entity_is_paged_by_several_tasks(spark):
    requests = spark.createDataFrame([("Item", None, 0, None), ("Item", "BU", 0, ["3", "7", "9"])],
                                     "entity string, business_unit string, chunk_no int, ids array<string>")
    pages = remote.fetch_paginated(requests, service, 2, tasks=4).collect()
    full = [(r.page_offset, json.loads(item)) for r in pages if r.business_unit is None for item in r["items"]]
    assert sorted(int(record["id"]) for _, record in full) == list(range(23))
    assert len({record["task"] for _, record in full}) > 1
    assert {offset for offset, _ in full} == set(range(0, 23, 2))
    few = [r for r in pages if r.business_unit == "BU"]
    assert sorted(i for r in few for i in r.record_ids) == ["3", "7", "9"]


def test_large_pages_are_handed_on_in_parts():
    # Made-up records, ten long pages of one request.
    def transport(entity, ids, limit, offset):
        text = "x" * 1_000_000
        return 200, '{"data": {"items": {"list": [' + (f'{{"id":"{offset}","x":"{text}"}}' if offset < 10 else "") + "]}}}"

    requests = pd.DataFrame({"entity": ["Item"], "business_unit": ["BU"], "chunk_no": [0], "ids": [None], "lane": [0], "lanes": [1]})
    parts = list(remote._pages_of(transport, 1, 1, 0.0)(iter([requests])))
    assert [len(p) for p in parts] == [4, 4, 2]
    assert [o for p in parts for o in p["page_offset"]] == list(range(10))
