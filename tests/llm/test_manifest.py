"""The dataset manifest against a plain Python tree, over small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pricelink.llm import manifest

SCHEMA = "doc_id long, lang string, text string, position string, digest string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over ``leaves`` and the neighbours left and right of each leaf's way up."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(leaf, [n]) for n, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[n:n + 8] for n in range(0, len(nodes), 8)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
        nodes = [(sha("".join(d for d, _ in run)), [n for _, below in run for n in below]) for run in runs]
    return nodes[0][0], paths


@pytest.fixture(scope="module")
def rows():
    """Ids far apart, negative, repeated and missing; a language with one row and one without a name."""
    ids = [*range(-70, 600, 3), -2 ** 63, 2 ** 63 - 1, 2 ** 40, 2 ** 40 + 1, 5, 5, 5, None, None]
    langs = ["a", None, "é", "ab"]
    return [(n, langs[k % 4], None if k % 9 == 0 else f"Text {k % 50}", "x", "y", "z") for k, n in enumerate(ids)] + [
        (1, "lone", "", "x", "y", "z")]


def test_every_leaf_has_its_place(spark, rows):
    columns = [F.col(c) for c in ("doc_id", "lang", "text")]
    found = manifest.prove(spark.createDataFrame(rows, SCHEMA), "lang", "doc_id",
                           manifest.leaf_digest(*columns), ["text", "path"]).collect()

    def leaf(row) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    branches: dict = {}
    for row in rows:
        branches.setdefault(row[1], []).append(((row[0] is None, row[0] or 0, leaf(row)), row[0]))
    names = sorted(branches, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([key[2] for key, _ in sorted(branches[name])]) for name in names]
    root, tops = tree([top for top, _ in trees])
    expected = [(doc_id, key[2], top, root, path + above) for name, (top, paths), above in zip(names, trees, tops)
                for (key, doc_id), path in zip(sorted(branches[name]), paths)]
    assert sorted(str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r[4]])) for r in found) == sorted(
        map(str, expected))


def test_altered_rows_are_noticed(spark, rows):
    digest = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    altered = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"received": manifest.leaf_digest(F.col("doc_id"), altered), "same": altered.eqNullSafe(F.col("text"))})
    leaves = manifest.prove(docs, "lang", "doc_id", digest, ["received", "same"])
    checked = leaves.select("same", (manifest.fold(F.col("received"), F.col("path")) == F.col("root")).alias("sound"))
    assert {(True, True), (False, False)} == {tuple(r) for r in checked.collect()}


def test_empty_table_has_no_leaves(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA), "lang", "doc_id", F.lit("")).collect() == []
