"""Monthly FX rates from the cells of yearly FX workbooks.

A workbook is one file; its sheets ``January``..``December`` hold a title
block in rows 1-5, a header in row 6 and data from row 7: column A the
country, B the currency code and E the rate in USD per unit. A sheet ends at
its first data row without a currency; rows naming ``BANK RATE`` are central
bank rates, not exchange rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.periods import MONTH_NAMES, month_number
from pricelink.sources import xlsx
from pricelink.sources.pages import trim_unicode

FIRST_DATA_ROW = 7
BANK_RATE_MARKER = "BANK RATE"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def month_sheet_rows(files: DataFrame) -> DataFrame:
    """Country, currency and rate texts of every data row on the workbooks' month sheets.

    Blank rows stay as nulls, since a sheet's data ends at the first one.
    """
    rows = xlsx.workbook_rows(files, list(MONTH_NAMES)).filter(F.col("row_num") >= FIRST_DATA_ROW)
    cell = {name: F.try_element_at("cells", F.lit(column)).alias(name)
            for name, column in (("country", 1), ("currency", 2), ("rate", 5))}
    return rows.select("file_name", "sheet_name", "row_num", *cell.values())


def parse_rate(text: Column) -> Column:
    """A finite decimal number (optionally signed, with an exponent), else null."""
    t = trim_unicode(text)
    value = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def classify_sheet_rows(cells: DataFrame) -> DataFrame:
    """Data rows of the month sheets with the reason each one is dropped, if any.

    Reasons in order: ``after_blank`` (the first row without a currency and
    every later row), ``bank_rate``, ``bad_rate``.
    """
    data = cells.filter(F.col("sheet_name").isin(*MONTH_NAMES) & F.col("row_num").isNotNull()
                        & (F.col("row_num") >= FIRST_DATA_ROW))
    sheet = Window.partitionBy("file_name", "sheet_name")
    cut = F.min(F.when(F.col("col_b").isNull(), F.col("row_num"))).over(sheet)
    rate = parse_rate(F.col("col_e"))
    reason = (F.when(F.col("_cut").isNotNull() & (F.col("row_num") >= F.col("_cut")),
                     F.lit("after_blank"))
              .when(F.coalesce(F.col("col_a").contains(BANK_RATE_MARKER), F.lit(False)),
                    F.lit("bank_rate"))
              .when(F.col("rate").isNull(), F.lit("bad_rate")))
    return (data.withColumn("_cut", cut).withColumn("rate", rate)
            .withColumn("reason", reason).drop("_cut"))


def fx_rates_from_cells(cells: DataFrame) -> DataFrame:
    """The monthly FX table: period, currency code exactly as given, rate.

    The period is the file name's first four characters and the sheet's
    month number. Rows repeated across workbooks all stay.
    """
    kept = classify_sheet_rows(cells).filter(F.col("reason").isNull())
    return kept.select(
        F.concat(F.substring("file_name", 1, 4), F.lit("-"), month_number("sheet_name")).alias("period"),
        F.col("col_b").alias("target_currency"), "rate")


def quarantined_rows(cells: DataFrame) -> DataFrame:
    """Data rows the FX load drops, with the first reason that applies."""
    return (classify_sheet_rows(cells).filter(F.col("reason").isNotNull())
            .select("file_name", "sheet_name", "row_num", "col_a", "col_b", "col_e", "reason"))
