"""FX and unit lookups, and unit-label splitting.

FX and unit tables are fixed lookup data: they do not grow with the contracts or
the series, but with the calendar and the world's currencies and units. So they are sent to
every task that converts contract months, which are many and wide, and stay where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.periods import horizon_month, label_month

TONNE = "MT"
# The label of a price or operand without one.
DEFAULT_UOM = "USD/MT"
# A unit that is relabelled as tonnes without any change of value.
TONNE_ALIAS = "MMBTU"


def clean_fx_rates(fx: DataFrame) -> DataFrame:
    """One rate per (period, currency), flagging periods whose rows disagree.

    Currency codes are trimmed and upper-cased; identical rows collapse.
    A rate is USD per unit of the currency.
    """
    rate = F.col("rate").cast("double")
    usable = fx.filter(F.col("period").isNotNull() & F.col("target_currency").isNotNull()
                       & F.col("rate").isNotNull() & ~F.isnan(rate))
    return (usable.select("period", F.upper(F.trim("target_currency")).alias("currency"),
                          rate.alias("rate"))
            .groupBy("period", "currency")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("rate").alias("lo"),
                 F.max("rate").alias("hi"))
            .select("period", "currency",
                    F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("rate"),
                    "n_rows", (F.col("lo") != F.col("hi")).alias("conflict")))


def extend_rates(clean_fx: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Monthly rates of every currency without holes, up to the horizon month at least.

    A month without a rate, or whose rows disagree, takes the latest earlier one, and
    ``rate_month`` tells where it comes from. Each known rate is repeated up to the
    next, so only the known ones are sorted.
    """
    known = (clean_fx.filter(~F.col("conflict")).select("currency", label_month("period").alias("rate_month"), "rate")
             .filter(F.col("rate_month").isNotNull()))
    following = F.lead("rate_month").over(Window.partitionBy("currency").orderBy("rate_month"))
    last = F.coalesce(F.add_months(following, -1), F.greatest("rate_month", F.lit(horizon_month(as_of, horizon))))
    months = F.sequence("rate_month", last, F.expr("interval 1 month"))
    return known.withColumn("months", months).select("currency", F.explode("months").alias("month"), "rate", "rate_month")


def clean_uom_ratios(uom: DataFrame) -> DataFrame:
    """One ratio to tonnes per unit, flagging units whose rows disagree."""
    usable = uom.filter((F.upper(F.trim("target_uom")) == TONNE) & F.col("uom").isNotNull()
                        & F.col("ratio").isNotNull())
    return (usable.select(F.upper(F.trim("uom")).alias("unit"),
                          F.col("ratio").cast("double").alias("ratio"))
            .groupBy("unit")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("ratio").alias("lo"),
                 F.max("ratio").alias("hi"))
            .select("unit", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("ratio"),
                    "n_rows", (F.col("lo") != F.col("hi")).alias("conflict")))


def pivot_fx_rates(clean_fx: DataFrame) -> DataFrame:
    """One row per period with a map from currency to rate (conflicts left out)."""
    entries = F.collect_list(F.when(~F.col("conflict"), F.struct("currency", "rate")))
    return (clean_fx.groupBy("period").agg(F.map_from_entries(entries).alias("rates"))
            .select("period", "rates", F.size("rates").cast("int").alias("n_currencies")))


def known_units(uom: DataFrame) -> DataFrame:
    """Upper-cased units that the raw table converts to tonnes with a ratio."""
    return (uom.filter((F.upper("target_uom") == TONNE) & F.col("ratio").isNotNull()
                       & F.col("uom").isNotNull())
            .select(F.upper("uom").alias("unit")).distinct()
            .withColumn("known", F.lit(True)))


def _piece(c: Column) -> Column:
    return F.when(c != "", c)


def split_labels(labels: DataFrame, uom: DataFrame, label_col: str = "label") -> DataFrame:
    """Adds ``n_parts``, ``currency``, ``unit`` and ``takes_part`` to each label.

    The label is upper-cased and split at every ``/``. Two pieces are a
    currency and a unit; a lone piece is a unit if the unit table converts
    it to tonnes, else a currency; more pieces give neither. ``MMBTU`` is
    reported as ``MT``.
    """
    parts = F.split(F.upper(F.col(label_col)), "/", -1)
    staged = labels.withColumn("_parts", parts).withColumn("n_parts", F.size("_parts"))
    lone = F.get(F.col("_parts"), 0)
    staged = staged.withColumn("_lone", F.when(F.col("n_parts") == 1, lone))
    known = known_units(uom)
    joined = staged.join(known, staged["_lone"] == known["unit"], "left").drop("unit")
    is_unit = F.coalesce(F.col("known"), F.lit(False))
    first, second = _piece(F.get(F.col("_parts"), 0)), _piece(F.get(F.col("_parts"), 1))
    currency = (F.when(F.col("n_parts") == 2, first)
                .when((F.col("n_parts") == 1) & ~is_unit, first))
    raw_unit = (F.when(F.col("n_parts") == 2, second)
                .when((F.col("n_parts") == 1) & is_unit, first))
    unit = F.when(raw_unit == TONNE_ALIAS, F.lit(TONNE)).otherwise(raw_unit)
    return (joined.withColumn("currency", currency).withColumn("unit", unit)
            .withColumn("takes_part", F.col("n_parts") <= 2)
            .withColumn("n_parts", F.col("n_parts").cast("int"))
            .drop("_parts", "_lone", "known"))
