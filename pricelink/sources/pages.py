"""Year-by-month price tables in fetched series pages.

A page holds month headers in ``th`` cells whose id is ``col`` plus optional
digits, and data rows (``tr`` of class ``odd`` or ``even``) holding a year
``th`` and price ``td`` cells that pair with the headers by position. The
cells are pulled out with regular expressions on the executors' JVM, so a
page never leaves Spark; character references are decoded with the HTML4
unescaper that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.periods import short_month_number

# Tags and attribute names ignore case, attribute values don't; ``data-id`` is not ``id``.
_TH_HEADER = (r"(?is)<th\b(?=[^>]*[\s\"'/]id\s*=\s*(?-i:\"col[0-9]*\"|'col[0-9]*'|col[0-9]*(?=[\s>/])))"
              r"[^>]*>(.*?)</th\s*>")
_TR_ROW = (r"(?is)<tr\b(?=[^>]*[\s\"'/]class\s*=\s*(?-i:\"(?:[^\"]*\s)?(?:odd|even)(?:\s[^\"]*)?\""
           r"|'(?:[^']*\s)?(?:odd|even)(?:\s[^']*)?'|(?:odd|even)(?=[\s>/])))[^>]*>"
           r"(.*?)(?=</tr\s*>|<tr\b|</tbody\s*>|</table\s*>)")
_FIRST_TH = r"(?is)<th\b[^>]*>(.*?)</th\s*>"
_TD_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
# Python's notion of white space: ASCII controls, Unicode separators, NEL.
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def trim_unicode(c: Column) -> Column:
    """Strip all Unicode white space (including no-break spaces) at both ends."""
    return F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+$", "")


def element_text(fragment: Column) -> Column:
    """The text of an HTML fragment: tags removed, character references decoded."""
    stripped = F.regexp_replace(fragment, r"<[^>]*>", "")
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), stripped)


def header_text(fragment: Column) -> Column:
    return trim_unicode(F.regexp_replace(element_text(fragment), r"\r?\n", " "))


def cell_text(fragment: Column) -> Column:
    return trim_unicode(F.regexp_replace(element_text(fragment), r"[\r\n]", ""))


def usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 with a body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per mnemonic, its latest usable fetch (latest ``fetched_at``, then larger id)."""
    pick = F.struct(F.col("fetched_at"), F.col("page_id"), F.col("html"))
    return (usable_fetches(pages).groupBy("mnemonic").agg(F.max(pick).alias("p"))
            .select(F.col("p.page_id").alias("page_id"), "mnemonic", F.col("p.html").alias("html")))


def year_month_cells(pages: DataFrame) -> DataFrame:
    """Every header-cell pair of every page: page, row, year, position, month, raw cell text."""
    headers = F.filter(
        F.transform(F.regexp_extract_all("html", F.lit(_TH_HEADER), 1), header_text),
        lambda h: h != "")
    rows = F.regexp_extract_all("html", F.lit(_TR_ROW), 1)
    per_row = pages.select(
        "page_id", "mnemonic",
        F.transform(headers, lambda h: short_month_number(h)).alias("headers"),
        F.posexplode(rows).alias("row_num", "row"))
    with_cells = per_row.select(
        "page_id", "mnemonic", "headers", "row_num",
        F.when(F.col("row").rlike(r"(?i)<th\b"),
               trim_unicode(element_text(F.regexp_extract("row", _FIRST_TH, 1)))).alias("year"),
        F.regexp_extract_all("row", F.lit(_TD_CELL), 1).alias("cells"))
    paired = with_cells.select(
        "page_id", "mnemonic", "row_num", "year",
        F.posexplode(F.slice(F.arrays_zip(F.col("cells").alias("cell"),
                                          F.col("headers").alias("month")),
                             1, F.least(F.size("cells"), F.size("headers")))).alias("pos", "pair"))
    return paired.select(
        "page_id", "mnemonic", "row_num", "year", (F.col("pos") + 1).cast("int").alias("col"),
        F.col("pair.month").alias("month"), cell_text(F.col("pair.cell")).alias("cell"))


def _typed(cells: DataFrame) -> DataFrame:
    """``cells`` with ``period``, ``price`` and ``forecast_flag``.

    ``(P)`` marks a provisional value (forecast flag ``Y``); ``(P)`` and
    ``(C)`` are removed and the rest is read as a decimal, null if it is
    not one.
    """
    text = F.col("cell")
    number = trim_unicode(F.replace(F.replace(text, F.lit("(P)"), F.lit("")), F.lit("(C)"), F.lit("")))
    return cells.select(
        "*", F.concat_ws("-", "year", "month").alias("period"),
        number.try_cast("decimal(38,18)").alias("price"),
        F.when(text.contains("(P)"), F.lit("Y")).otherwise(F.lit("N")).alias("forecast_flag"))


def priced_cells(cells: DataFrame, source: str) -> DataFrame:
    """Cells typed as index price rows of ``source``."""
    return _typed(cells).select("mnemonic", "period", "price", "forecast_flag",
                                F.lit(source).alias("source"), F.lit(source).alias("part"))


def page_revisions(pages: DataFrame) -> DataFrame:
    """Prices that changed, appeared or vanished between consecutive usable pages of a series.

    Each page becomes one row with a map of its periods, a few hundred at most,
    and is compared with the map of the page before it. Of several cells for
    one period, the first in page order counts.
    """
    usable = usable_fetches(pages)
    first = (_typed(year_month_cells(usable)).groupBy("page_id", "mnemonic", "period")
             .agg(F.min(F.struct("row_num", "col", "price", "forecast_flag")).alias("c")))
    value = F.struct(F.col("c.price").alias("price"), F.col("c.forecast_flag").alias("flag"))
    tables = (first.groupBy("page_id", "mnemonic")
              .agg(F.map_from_entries(F.collect_list(F.struct("period", value))).alias("new"))
              .join(usable.select("page_id", "fetched_at"), "page_id"))
    fetches = Window.partitionBy("mnemonic").orderBy("fetched_at", "page_id")
    both = (tables.withColumn("old", F.lag("new").over(fetches))
            .withColumn("previous_page_id", F.lag("page_id").over(fetches))
            .filter(F.col("previous_page_id").isNotNull()))
    merged = F.map_zip_with("old", "new", lambda period, old, new: F.struct(old.alias("old"), new.alias("new")))
    return (both.select("mnemonic", "page_id", "previous_page_id", "fetched_at", F.explode(merged).alias("period", "v"))
            .filter(~F.col("v.old").eqNullSafe(F.col("v.new")))
            .select("mnemonic", "page_id", "previous_page_id", "fetched_at", "period",
                    F.col("v.old.price").alias("old_price"), F.col("v.new.price").alias("new_price"),
                    F.col("v.old.flag").alias("old_flag"), F.col("v.new.flag").alias("new_flag")))


def price_revisions(pages: DataFrame) -> DataFrame:
    """Published prices that a later page changed or withdrew, with the day of that page."""
    gone_or_new = F.col("new_price").isNull() | (F.col("new_price") != F.col("old_price"))
    return page_revisions(pages).filter(F.col("old_price").isNotNull() & gone_or_new).select(
        "mnemonic", "period", F.to_date("fetched_at").alias("revised_on"))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Mnemonics without a usable page, with the reason and their fetch history.

    ``fetch_failed``: no fetch returned a page. ``no_table``: the latest
    returned page yields no header-cell pair.
    """
    history = (pages.groupBy("mnemonic")
               .agg(F.count(F.lit(1)).alias("n_fetches"),
                    F.max(F.struct("fetched_at", "page_id", "status")).alias("last")))
    latest = latest_fetches(pages)
    pairs = (year_month_cells(latest).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_pairs")))
    judged = (latest.join(pairs, "page_id", "left")
              .select("mnemonic", F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs")))
    return (history.join(judged, "mnemonic", "left")
            .withColumn("reason", F.when(F.col("n_pairs").isNull(), F.lit("fetch_failed"))
                        .when(F.col("n_pairs") == 0, F.lit("no_table")))
            .filter(F.col("reason").isNotNull())
            .select("mnemonic", "reason", "n_fetches",
                    F.col("last.status").cast("int").alias("last_status")))
