"""Feed ingestion jobs: series pages and FX workbooks into the price tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricelink.session import run_folder
from pricelink.sources import pages as pg
from pricelink.sources import sinks
from pricelink.sources import workbooks as wb
from pricelink.sources.tables import read_table

# Source name under which page-fetched prices are published.
PAGE_SOURCE = "STATWEB"


def extract_year_month_cells(spark: SparkSession, root: str) -> DataFrame:
    """Raw year-by-month cells of every successful page fetch."""
    return pg.year_month_cells(pg.usable_fetches(read_table(spark, root, "index_pages"))).drop("row_num")


def index_page_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Published prices that differ between two fetches of a series page."""
    return pg.page_revisions(read_table(spark, root, "index_pages")).drop("fetched_at")


def failed_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Series whose pages could not be used."""
    return pg.failed_fetches(read_table(spark, root, "index_pages"))


def index_rows_from_pages(pages: DataFrame, source: str = PAGE_SOURCE) -> DataFrame:
    """Index price rows of ``source`` from each series' latest usable page."""
    return pg.priced_cells(pg.year_month_cells(pg.latest_fetches(pages)), source)


def ingest_index_pages(spark: SparkSession, root: str, source: str = PAGE_SOURCE) -> DataFrame:
    """Index price rows from fetched series pages, for one source."""
    return index_rows_from_pages(read_table(spark, root, "index_pages"), source)


def publish_index_pages(pages: DataFrame, index_path: str, source: str = PAGE_SOURCE):
    """Replace ``source``'s partition of the index table from its pages.

    Returns whether anything was written and the report of series without a
    usable page, so a partial load is visible.
    """
    written = sinks.overwrite_source_partition(index_rows_from_pages(pages, source), index_path)
    return written, pg.failed_fetches(pages)


def load_index_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the fetched pages to the index table under ``path``; returns the table as stored.

    Series without a usable page are reported in the table ``failed_fetches``
    beside it. Without a ``path`` both go to a new folder under the shared work folder.
    """
    path = path or run_folder(spark, "index_pages")
    pages = read_table(spark, root, "index_pages")
    written, failed = publish_index_pages(pages, f"{path}/index_prices")
    failed.write.mode("overwrite").parquet(f"{path}/failed_fetches")
    rows = index_rows_from_pages(pages)
    return spark.read.schema(rows.schema).parquet(f"{path}/index_prices") if written else rows


def ingest_fx_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The monthly FX table from the workbook cells."""
    return wb.fx_rates_from_cells(read_table(spark, root, "fx_sheet_rows"))


def quarantine_fx_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Workbook data rows the FX load drops, with the reason."""
    return wb.quarantined_rows(read_table(spark, root, "fx_sheet_rows"))


def publish_fx_workbooks(cells: DataFrame, fx_path: str) -> bool:
    """Replace the whole FX table; an empty result keeps the old one."""
    return sinks.overwrite_snapshot(wb.fx_rates_from_cells(cells), fx_path)


def load_fx_workbooks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the workbooks' rates as the FX table at ``path``; returns the table as stored.

    Without workbook cells under ``root`` nothing is published and the result is
    empty. Without a ``path`` the table goes to a new folder under the shared work folder.
    """
    path = path or run_folder(spark, "fx_rates")
    try:
        cells = read_table(spark, root, "fx_sheet_rows")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "period string, target_currency string, rate double")
    return spark.read.parquet(path) if publish_fx_workbooks(cells, path) else wb.fx_rates_from_cells(cells)


FX_DATA_ROWS_SQL = """
WITH data AS (
  SELECT * FROM fx_sheet_rows
  WHERE sheet_name IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                       'September', 'October', 'November', 'December')
    AND row_num >= 7),
cut AS (SELECT file_name, sheet_name, min(row_num) FILTER (WHERE col_b IS NULL) AS cut
        FROM data GROUP BY ALL),
typed AS (
  SELECT d.*, c.cut,
    CASE WHEN regexp_matches(regexp_replace(col_e, '^\\s+|\\s+$', '', 'g'),
                             '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(col_e, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS rate
  FROM data d JOIN cut c USING (file_name, sheet_name))
SELECT *, CASE WHEN cut IS NOT NULL AND row_num >= cut THEN 'after_blank'
               WHEN coalesce(contains(col_a, 'BANK RATE'), false) THEN 'bank_rate'
               WHEN rate IS NULL OR isinf(rate) THEN 'bad_rate' END AS reason
FROM typed
"""

INGEST_FX_WORKBOOKS_SQL = f"""
SELECT substr(file_name, 1, 4) || '-' || CASE sheet_name
    WHEN 'January' THEN '01' WHEN 'February' THEN '02' WHEN 'March' THEN '03' WHEN 'April' THEN '04'
    WHEN 'May' THEN '05' WHEN 'June' THEN '06' WHEN 'July' THEN '07' WHEN 'August' THEN '08'
    WHEN 'September' THEN '09' WHEN 'October' THEN '10' WHEN 'November' THEN '11'
    WHEN 'December' THEN '12' END AS period,
  col_b AS target_currency, rate
FROM ({FX_DATA_ROWS_SQL}) WHERE reason IS NULL
"""

QUARANTINE_FX_SHEET_ROWS_SQL = f"""
SELECT file_name, sheet_name, row_num, col_a, col_b, col_e, reason
FROM ({FX_DATA_ROWS_SQL}) WHERE reason IS NOT NULL
"""
