"""Extracted records as fields: values found again, odd JSON."""

import json
import math

from pricelink.plans import changes as jobs
from pricelink.sources.records import fields
from pricelink.sources.tables import read_table


def _rebuilt(found: dict) -> object:
    """The value that the fields of one record describe; lists come back as dicts of positions."""
    tree: dict = {}
    for path, value in found.items():
        *steps, last = path.split("/")[1:]
        node = tree
        for step in steps:
            node = node.setdefault(step, {})
        node[last] = value
    return tree


def _plain(value):
    if isinstance(value, list):
        value = {str(n): v for n, v in enumerate(value)}
    if isinstance(value, dict):
        parts = {k.replace("~", "~0").replace("/", "~1"): _plain(v) for k, v in value.items()}
        return {k: v for k, v in parts.items() if v != {}}
    return value


def test_records_are_rebuilt_from_their_fields(spark, root):
    by_record: dict = {}
    for r in jobs.flatten_record_fields(spark, root).collect():
        value = {"string": r.text, "boolean": r.text == "true", "number": r.number}.get(r.kind)
        assert r.path not in by_record.setdefault(r.id, {})
        by_record[r.id][r.path] = r.kind if r.kind == "invalid" else value
    records = {r.id: r.payload for r in read_table(spark, root, "entity_records").collect()}
    assert set(by_record) == set(records)
    for record_id, payload in records.items():
        try:
            wanted = _plain(json.loads(payload))
        except ValueError:
            assert by_record[record_id] == {"": "invalid"}
        else:
            assert _rebuilt(by_record[record_id]) == wanted


def test_odd_json():
    assert sorted(fields('{"a":[{"b":1.50},"x"]}')) == [("/a/0/b", "number", None, 1.5), ("/a/1", "string", "x", None)]
    assert list(fields('{"a/~":1,"a/~":true,"e":{},"l":[]}')) == [("/a~1~0", "boolean", "true", None)]
    assert list(fields("null")) == [("", "null", None, None)]
    assert list(fields(r'"\ud800é"')) == [("", "string", "�é", None)]
    assert list(fields("1" + "0" * 5000)) == [("", "number", None, math.inf)]
    for broken in (None, "", "{", "NaN", "[1,]", "{} {}", "﻿1", "'a'"):
        assert list(fields(broken)) == [("", "invalid", None, None)]
