"""Page and workbook feeds: cell extraction, typing, publishing round trips.

The page oracle is a small reader built on Python's own HTML parser, applied
page by page to the same table.
"""

from __future__ import annotations

import datetime as dt
import html.parser
import re
import tempfile
from decimal import Decimal

import duckdb
import pytest

from pricelink.plans import feeds
from pricelink.sources import pages as pg
from pricelink.sources.tables import table_path

from .compare import assert_same_rows, check_against_sql

SHORT = {m: f"{i:02d}" for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], 1)}


class _Reader(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.headers, self.rows = [], []
        self._th = None
        self._row = None
        self._cell = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tr":
            classes = (a.get("class") or "").split()
            self._row = {"th": None, "td": []} if {"odd", "even"} & set(classes) else None
            if self._row is not None:
                self.rows.append(self._row)
        elif tag == "th":
            self._th = {"id": a.get("id"), "text": []}
        elif tag == "td" and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "th" and self._th is not None:
            text = "".join(self._th["text"])
            if self._th["id"] and re.fullmatch(r"col\d*", self._th["id"]):
                h = text.replace("\n", " ").strip()
                if h:
                    self.headers.append(SHORT.get(h, h))
            if self._row is not None and self._row["th"] is None:
                self._row["th"] = text.strip()
            self._th = None
        elif tag == "td" and self._cell is not None:
            self._row["td"].append("".join(self._cell).replace("\n", "").replace("\r", "").strip())
            self._cell = None

    def handle_data(self, data):
        if self._th is not None:
            self._th["text"].append(data)
        if self._cell is not None:
            self._cell.append(data)


def _oracle_cells(rows):
    out = []
    for page_id, mnemonic, page in rows:
        reader = _Reader()
        reader.feed(page)
        for r in reader.rows:
            for i, (cell, header) in enumerate(zip(r["td"], reader.headers), 1):
                out.append((page_id, mnemonic, r["th"], i, header, cell))
    return sorted(out, key=lambda x: (x[0], x[2] or "", x[3]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cells_match_html_parser(spark, scale):
    from .conftest import data_root
    root = data_root(scale)
    got = sorted((tuple(r) for r in feeds.extract_year_month_cells(spark, root).collect()),
                 key=lambda x: (x[0], x[2] or "", x[3]))
    rows = duckdb.sql(f"SELECT page_id, mnemonic, html FROM read_parquet("
                      f"'{table_path(root, 'index_pages')}') WHERE status = 200 AND html IS NOT NULL"
                      ).fetchall()
    assert got == _oracle_cells(rows)


def test_priced_cells(spark):
    # Made-up cells covering the annotations and blanks seen on pages.
    cells = spark.createDataFrame(
        [("M", "2020", "01", "201.3"), ("M", "2020", "02", "202.1(P)"), ("M", "2020", "03", "199.0(C)"),
         ("M", "2020", "04", ""), ("M", "2020", "05", "-")], "mnemonic string, year string, month string, cell string")
    got = {r["period"]: (r["price"], r["forecast_flag"]) for r in pg.priced_cells(cells, "SRC").collect()}
    assert got == {"2020-01": (Decimal("201.3"), "N"), "2020-02": (Decimal("202.1"), "Y"),
                   "2020-03": (Decimal("199.0"), "N"), "2020-04": (None, "N"), "2020-05": (None, "N")}


def test_ingest_uses_latest_page(spark, root):
    rows = feeds.ingest_index_pages(spark, root)
    assert rows.count() > 0
    assert {r["source"] for r in rows.select("source").distinct().collect()} == {"STATWEB"}


def test_fx_matches_sql(spark, root, duck):
    assert check_against_sql(feeds.ingest_fx_workbooks(spark, root), duck,
                             feeds.INGEST_FX_WORKBOOKS_SQL) > 0
    assert check_against_sql(feeds.quarantine_fx_sheet_rows(spark, root), duck,
                             feeds.QUARANTINE_FX_SHEET_ROWS_SQL) > 0


def test_fx_rules(spark):
    # Made-up sheet rows: a rate, a bank-rate row, a text rate, a blank, then a later rate.
    rows = [("2020_fx.xlsx", "January", 7, "Euroland", "EUR", "1.1"),
            ("2020_fx.xlsx", "January", 8, "X BANK RATE", "XBR", "2.0"),
            ("2020_fx.xlsx", "January", 9, "Pound", "GBP", "tbd"),
            ("2020_fx.xlsx", "January", 10, "Notes", None, None),
            ("2020_fx.xlsx", "January", 11, "Yen", "JPY", "0.009"),
            ("2020_fx.xlsx", "Notes", 7, "Yen", "JPY", "0.009")]
    df = spark.createDataFrame(rows, "file_name string, sheet_name string, row_num int, col_a string, "
                                     "col_b string, col_e string")
    from pricelink.sources import workbooks as wb
    assert [tuple(r) for r in wb.fx_rates_from_cells(df).collect()] == [("2020-01", "EUR", 1.1)]
    reasons = {r["row_num"]: r["reason"] for r in wb.quarantined_rows(df).collect()}
    assert reasons == {8: "bank_rate", 9: "bad_rate", 10: "after_blank", 11: "after_blank"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failed_fetches_brute_force(spark, scale):
    from .conftest import data_root
    root = data_root(scale)
    rows = duckdb.sql(f"SELECT page_id, mnemonic, fetched_at, status, html FROM read_parquet("
                      f"'{table_path(root, 'index_pages')}')").fetchall()
    by_mnemonic = {}
    for r in rows:
        by_mnemonic.setdefault(r[1], []).append(r)
    want = {}
    for mnemonic, fetches in by_mnemonic.items():
        last = max(fetches, key=lambda r: (r[2], r[0]))
        usable = [r for r in fetches if r[3] == 200 and r[4] is not None]
        if not usable:
            reason = "fetch_failed"
        else:
            latest = max(usable, key=lambda r: (r[2], r[0]))
            reason = None if _oracle_cells([(latest[0], mnemonic, latest[4])]) else "no_table"
        if reason:
            want[mnemonic] = (reason, len(fetches), last[3])
    got = {r["mnemonic"]: (r["reason"], r["n_fetches"], r["last_status"])
           for r in feeds.failed_page_fetches(spark, root).collect()}
    assert got == want


def _decimal(text):
    import decimal
    try:
        value = Decimal(text)
    except decimal.InvalidOperation:
        return None
    return value if value.is_finite() else None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_ingest_pages_brute_force(spark, scale):
    from .conftest import data_root
    root = data_root(scale)
    rows = duckdb.sql(f"SELECT page_id, mnemonic, fetched_at, html FROM read_parquet("
                      f"'{table_path(root, 'index_pages')}') WHERE status = 200 AND html IS NOT NULL"
                      ).fetchall()
    latest = {}
    for r in rows:
        if r[1] not in latest or (r[2], r[0]) > (latest[r[1]][2], latest[r[1]][0]):
            latest[r[1]] = r
    want = []
    for page_id, mnemonic, _, page in latest.values():
        for _, _, year, _, month, cell in _oracle_cells([(page_id, mnemonic, page)]):
            number = cell.replace("(P)", "").replace("(C)", "").strip()
            want.append((mnemonic, f"{year}-{month}", _decimal(number) if number else None,
                         "Y" if "(P)" in cell else "N"))
    got = [(r["mnemonic"], r["period"], r["price"], r["forecast_flag"])
           for r in feeds.ingest_index_pages(spark, root).collect()]
    norm = lambda xs: sorted(((m, p, None if v is None else float(v), f) for m, p, v, f in xs), key=repr)
    assert norm(got) == norm(want)


def test_only_exact_attributes_mark_headers_and_rows(spark):
    html = ('<table><tr class="head"><th data-id="col1">Bad</th><th id="COL2">Bad</th><th id="col1">Jan</th></tr>'
            '<tr data-class="odd"><th>2023</th><td>1.0</td></tr><tr class="ODD"><th>2024</th><td>2.0</td></tr>'
            '<tr class="odd"><th>2025</th><td>3.0</td></tr></table>')
    pages = spark.createDataFrame([(1, "X", html)], "page_id long, mnemonic string, html string")
    rows = [r.asDict() for r in pg.year_month_cells(pages).collect()]
    assert len(rows) == 1 and "2025" in map(str, rows[0].values())


def test_loads_return_what_they_stored(spark, root, tmp_path):
    from pricelink.plans.feeds import ingest_fx_workbooks, ingest_index_pages, load_fx_workbooks, load_index_pages
    for load, rows, stored in ((load_index_pages, ingest_index_pages, "pages/index_prices"),
                               (load_fx_workbooks, ingest_fx_workbooks, "fx")):
        loaded = load(spark, root, str(tmp_path / stored.split("/")[0]))
        want = rows(spark, root)
        assert loaded.columns == want.columns and loaded.count() == want.count() > 0
        assert loaded.exceptAll(want).isEmpty()
        assert spark.read.parquet(str(tmp_path / stored)).count() == want.count()
    failed = spark.read.parquet(str(tmp_path / "pages/failed_fetches"))
    assert failed.count() == feeds.failed_page_fetches(spark, root).count()


def test_missing_workbook_folder_gives_no_rates(spark, tmp_path):
    from pricelink.plans.feeds import load_fx_workbooks
    assert load_fx_workbooks(spark, str(tmp_path), str(tmp_path / "fx")).isEmpty()
    assert not (tmp_path / "fx").exists()


def test_revisions_match_a_plain_comparison(spark):
    from .conftest import data_root
    root = data_root("sf0.1")  # smaller scales hold no series whose fetches differ
    rows = duckdb.sql(f"SELECT mnemonic, fetched_at, page_id, html FROM read_parquet("
                      f"'{table_path(root, 'index_pages')}') WHERE status = 200 AND html IS NOT NULL "
                      "ORDER BY mnemonic, fetched_at, page_id").fetchall()
    want, last = [], {}
    for mnemonic, _, page_id, page in rows:
        reader, table = _Reader(), {}
        reader.feed(page)
        for r in reader.rows:
            for cell, month in zip(r["td"], reader.headers):
                number = cell.replace("(P)", "").replace("(C)", "").strip()
                table.setdefault(f"{r['th']}-{month}", (_decimal(number) if number else None,
                                                        "Y" if "(P)" in cell else "N"))
        if not table:
            continue
        before, old = last.get(mnemonic, (None, {}))
        last[mnemonic] = page_id, table
        for period in (old.keys() | table.keys()) if before else ():
            was, now = old.get(period, (None, None)), table.get(period, (None, None))
            if was != now:
                want.append((mnemonic, page_id, before, period, was[0], now[0], was[1], now[1]))
    assert_same_rows(feeds.index_page_revisions(spark, root).collect(), want)
    assert want
