"""Effective-dated base prices.

A base price applies in the half-open interval ``[effective, expires)``. A row
without a supplier belongs to an index (``item`` is a mnemonic); a row with
one belongs to a material bought from that supplier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(2999, 1, 1)
NAN_TEXT = "NaN"
# Months are counted from the year 0; 2**17 of them reach beyond the year 9999.
_LEVEL_COUNT = 17


def nan_to_null(c) -> Column:
    """The text ``NaN`` stands for a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(NAN_TEXT))


def nan_double(c) -> Column:
    """A float as a double, with NaN as null."""
    d = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(d), d)


def _bound(text: Column, default: dt.date) -> tuple[Column, Column]:
    parsed = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return F.coalesce(parsed, F.lit(default)), text.isNull() | parsed.isNotNull()


def clean_base_prices(raw: DataFrame) -> DataFrame:
    """Typed base price intervals; identical cleaned rows appear once.

    ``NaN`` text is null; an open start is 1900-01-01 and an open end
    2999-01-01; a date text that does not parse drops the row. Overlapping
    intervals are kept: the lookups choose among them.
    """
    item = nan_to_null("item")
    supplier = nan_to_null("supplier")
    eff_text, exp_text = nan_to_null("effective_date"), nan_to_null("expires_date")
    effective, eff_ok = _bound(eff_text, OPEN_START)
    expires, exp_ok = _bound(exp_text, OPEN_END)
    return (raw.select(
        item.alias("item"), supplier.alias("supplier"),
        effective.alias("effective"), expires.alias("expires"),
        nan_double("base_price").alias("base_price"),
        nan_to_null("base_price_uom").alias("base_price_uom"),
        nan_double("price_q0").alias("price_q0"),
        supplier.isNull().alias("is_index"),
        (eff_ok & exp_ok).alias("_ok"))
        .filter(F.col("item").isNotNull() & F.col("_ok"))
        .drop("_ok")
        .distinct())


def _first_month(date: str) -> Column:
    """The number of the first month that begins on or after ``date``."""
    return F.year(date) * 12 + F.month(date) - 1 + (F.dayofmonth(date) > 1).cast("int")


def _month_start(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


def _levels() -> Column:
    return F.sequence(F.lit(0), F.lit(_LEVEL_COUNT - 1))


def _blocks(first: Column, last: Column) -> Column:
    """The months from ``first`` to before ``last`` as few blocks ``(level, block)``.

    A block of level k is a run of 2**k months that starts at a multiple of its length.
    """
    def at_level(level: Column) -> Column:
        start = -F.call_function("shiftright", -first, level)
        end = F.call_function("shiftright", last, level)
        return F.array(
            F.when((start < end) & (start % 2 == 1), F.struct(level.alias("level"), start.alias("block"))),
            F.when((start < end) & (end % 2 == 1), F.struct(level.alias("level"), (end - 1).alias("block"))))
    return F.filter(F.flatten(F.transform(_levels(), at_level)), lambda b: b.isNotNull())


def segments(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Overlapping intervals resolved into non-overlapping segments of whole months per key.

    Every interval bound of a key starts a segment that runs to the next
    bound; each segment keeps its winning price: the latest effective date,
    then the larger price (nulls last), then the unit by code point (nulls
    last).

    Intervals and segments meet in blocks of months: an interval is made up of at most
    two blocks of each length, a segment lies in one of each. So the work grows with
    the number of intervals, not with its square, and a key with very many of them
    is combined before the shuffle and spread over its blocks.
    """
    choice = F.struct(
        (-F.datediff(F.col("effective"), F.lit(OPEN_START))).alias("neg_effective"),
        F.col("base_price").isNull().alias("no_price"), (-F.col("base_price")).alias("neg_price"),
        F.col("base_price_uom").isNull().alias("no_uom"), F.col("base_price_uom").alias("uom"),
        F.col("base_price").alias("base_price"))
    spans = candidates.select(*key, _first_month("effective").alias("first"), _first_month("expires").alias("last"),
                              choice.alias("choice")).where("first < last")
    best = (spans.select(*key, "choice", F.inline(_blocks(F.col("first"), F.col("last"))))
            .groupBy(*key, "level", "block").agg(F.min("choice").alias("choice")))
    bounds = spans.select(*key, F.explode(F.array("first", "last")).alias("first")).distinct()
    pieces = (bounds.withColumn("last", F.lead("first").over(Window.partitionBy(*key).orderBy("first")))
              .where("last is not null").withColumn("level", F.explode(_levels()))
              .withColumn("block", F.call_function("shiftright", "first", "level")))
    found = pieces.join(best, [*key, "level", "block"]).groupBy(*key, "first", "last").agg(F.min("choice").alias("c"))
    return found.select(*key, _month_start("first").alias("start"), _month_start("last").alias("end"),
                        F.col("c.base_price").alias("base_price"), F.col("c.uom").alias("base_price_uom"))


def _attach(rows: DataFrame, candidates: DataFrame, on: dict[str, str]) -> DataFrame:
    """``rows`` with the ``base_price`` and ``base_price_uom`` in force in their ``month``, if any.

    Segments do not overlap, so a month matches at most one of them. ``on`` maps
    columns of ``rows`` to those that identify a candidate.
    """
    found = segments(candidates, list(on.values())).withColumnsRenamed({key: f"_{key}" for key in on.values()})
    same = [F.col(mine) == F.col(f"_{theirs}") for mine, theirs in on.items()]
    inside = (F.col("start") <= F.col("month")) & (F.col("month") < F.col("end"))
    return rows.join(found, [*same, inside], "left").select(*rows.columns, "base_price", "base_price_uom")


def index_base_price_by_month(months: DataFrame, clean: DataFrame) -> DataFrame:
    """``months`` (``mnemonic``, ``month`` and more) with the index base price in force, if any."""
    candidates = clean.filter(F.col("is_index")).select(
        "item", "effective", "expires", "base_price", "base_price_uom")
    return _attach(months, candidates, {"mnemonic": "item"})


def material_base_price_by_month(months: DataFrame, clean: DataFrame) -> DataFrame:
    """``months`` (``material_nbr``, ``supplier``, ``month`` and more) with the material's own base price."""
    candidates = clean.filter(~F.col("is_index")).select(
        "item", F.col("supplier").alias("buyer"), "effective", "expires", "base_price", "base_price_uom")
    return _attach(months, candidates, {"material_nbr": "item", "supplier": "buyer"})
