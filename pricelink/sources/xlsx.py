"""Workbook files (``.xlsx``) as Spark tables.

Files are listed with Spark's ``binaryFile`` source; each workbook is opened
in a task with the standard ``zipfile`` and XML readers. Its sheets come back
as rows of cells, or as a typed table whose columns are bound by header name.
Sheet rows without any cell value are kept as rows of nulls.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_SCHEMA = "file_name string, sheet_name string, row_num int, cells map<int,string>"
# Sheet rows handed to Spark at a time.
ROWS_PER_BATCH = 5_000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Characters that XML can't hold are written as their code, e.g. _x000D_.
_CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def scan_landing_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The files of a drop folder matching ``glob``; a missing folder gives no rows."""
    try:
        return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
                .select("path", "content"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, content binary")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    return _CODED.sub(lambda m: chr(int(m[1], 16)), text)


def _value(cell, shared: list[str]) -> str | None:
    kind, v = cell.get("t"), cell.find(f"{_MAIN}v")
    if kind == "inlineStr":
        return _text(cell) or None
    if v is None or not v.text:
        return None
    if kind == "s":
        return shared[int(v.text)] or None
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def read_rows(content: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, dict[int, str]]]:
    """``(sheet, row, {column: text})`` of every row of a workbook, without empty cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
        for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
            name = sheet.get("name")
            if sheets is not None and name not in sheets:
                continue
            target = targets[sheet.get(f"{_REL}id")].lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            for row in ElementTree.fromstring(book.read(part)).iter(f"{_MAIN}row"):
                cells = {}
                for cell in row.iter(f"{_MAIN}c"):
                    ref, value = _REF.match(cell.get("r", "")), _value(cell, shared)
                    if ref and value is not None:
                        cells[_col_number(ref[1])] = value
                yield name, int(row.get("r")), cells


def _map_workbooks(files: DataFrame, rows_of: Callable[[str, bytes], Iterator[tuple]], names: list[str],
                   types: list[pa.DataType], schema: str) -> DataFrame:
    """The rows that ``rows_of`` makes of each file's name and content."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                for rows in batched(rows_of(os.path.basename(path.as_py()), content.as_py()), ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names=names)
    return files.select("path", "content").mapInArrow(read, schema)


def workbook_rows(files: DataFrame, sheets: list[str]) -> DataFrame:
    """Every row of the named sheets with a map from column number to cell text."""
    wanted = set(sheets)

    def rows(name: str, content: bytes) -> Iterator[tuple]:
        for sheet, number, cells in read_rows(content, wanted):
            yield name, sheet, number, list(cells.items())

    types = [pa.string(), pa.string(), pa.int32(), pa.map_(pa.int32(), pa.string())]
    return _map_workbooks(files, rows, ["file_name", "sheet_name", "row_num", "cells"], types, ROW_SCHEMA)


def sheet_table(files: DataFrame, sheet: str, columns: list[tuple[str, str, str]],
                header_row: int = 1) -> DataFrame:
    """A typed table from one sheet: ``columns`` are (header, name, type), bound by header.

    Rows after the header row become rows; a header that is missing gives a
    null column; text that does not fit the type gives null.
    """
    headers, names = [c[0] for c in columns], [c[1] for c in columns]

    def rows(_: str, content: bytes) -> Iterator[tuple]:
        places: list[int | None] = [None] * len(headers)
        for _, number, cells in read_rows(content, {sheet}):
            if number == header_row:
                found = {text: column for column, text in cells.items()}
                places = [found.get(header) for header in headers]
            elif number > header_row:
                yield tuple(cells.get(place) for place in places)

    texts = _map_workbooks(files, rows, names, [pa.string()] * len(names), ", ".join(f"{n} string" for n in names))
    return texts.select(*[F.col(name).try_cast(kind).alias(name) for _, name, kind in columns])
