"""Index price series: source preference, quarters, calendar and flat forecast.

Everything here is keyed by index (``mnemonic``) and month. The raw table may
repeat a (mnemonic, period) many times, so the first step collapses it with an
aggregate that combines on the map side; later steps only see one row per
label, which bounds every per-index group by the length of the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.periods import (
    horizon_month, is_month_label, is_period_label, is_quarter_label,
    label_month, period_end_month, quarter_first_month)

PRICE_TYPE = "decimal(38,18)"
MANUAL_PREFIX = "Manual"


def prefer_source(prices: DataFrame, low_priority: str = MANUAL_PREFIX) -> DataFrame:
    """One row per (mnemonic, period) label, exactly as written.

    Order of preference: sources not starting with ``low_priority`` (case
    matters) first, even when their price is null; then source ascending;
    then price ascending with nulls last; then forecast flag. The winner is a
    minimum over a struct, so the choice does not depend on row order and the
    aggregate is partially computed before the shuffle.
    """
    rank = F.struct(
        F.coalesce(F.col("source").startswith(low_priority), F.lit(False)).alias("manual"),
        F.col("source").alias("source"),
        F.col("price").isNull().alias("no_price"),
        F.col("price").alias("price"),
        F.col("forecast_flag").alias("forecast_flag"))
    best = (prices.select("mnemonic", "period", rank.alias("r"))
            .groupBy("mnemonic", "period").agg(F.min("r").alias("r")))
    return best.select("mnemonic", "period", F.col("r.price").cast(PRICE_TYPE).alias("price"),
                       F.col("r.forecast_flag").alias("forecast_flag"),
                       F.col("r.source").alias("source"))


def dated_observations(preferred: DataFrame) -> DataFrame:
    """Priced rows with a valid label, dated by their month (a quarter by its third)."""
    return (preferred
            .filter(F.col("price").isNotNull() & is_period_label("period"))
            .withColumn("month", period_end_month("period"))
            .withColumn("is_quarter", is_quarter_label("period")))


def latest_period(preferred: DataFrame, as_of: dt.date, horizon: int = 3) -> DataFrame:
    """Latest priced month of each index that ends before the horizon month."""
    stop = horizon_month(as_of, horizon)
    return (dated_observations(preferred)
            .groupBy("mnemonic").agg(F.max("month").alias("latest_month"))
            .filter(F.col("latest_month") < F.lit(stop)))


def forecast_calendar(latest: DataFrame, as_of: dt.date, horizon: int = 3) -> DataFrame:
    """Every month after an index's latest month up to the horizon month."""
    stop = F.lit(horizon_month(as_of, horizon))
    return latest.select(
        "mnemonic",
        F.explode(F.sequence(F.add_months("latest_month", 1), stop,
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))


def recent_observations(preferred: DataFrame, k: int = 3) -> DataFrame:
    """Each index's ``k`` most recent observations, actuals before source forecasts.

    Within actuals and within the rest, later months come first; at the same
    month a monthly label precedes a quarter. Planned as a per-partition
    top-k (``WindowGroupLimit``) before the window.
    """
    order = Window.partitionBy("mnemonic").orderBy(
        F.coalesce(F.col("forecast_flag") != "N", F.lit(True)).asc(),
        F.col("month").desc(), F.col("is_quarter").asc())
    return (dated_observations(preferred)
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("mnemonic", F.col("rank").cast("int").alias("rank"), "period", "month",
                    "price", "forecast_flag", "source"))


def flat_forecast(calendar: DataFrame, recent: DataFrame) -> DataFrame:
    """Every forecast month gets the exact mean of the recent observations.

    The mean is aggregated once per index and then joined to the calendar; it
    does not roll forward. The source is the greatest among the observations.
    """
    basis = (recent.groupBy("mnemonic")
             .agg(F.sum("price").alias("total"), F.count("price").alias("n"),
                  F.max("source").alias("source")))
    return (calendar.join(basis, "mnemonic")
            .select("mnemonic", "month",
                    (F.col("total").cast("double") / F.col("n")).alias("calc_price"),
                    F.lit("Y").alias("forecast_flag"), "source"))


def expand_quarters(preferred: DataFrame) -> DataFrame:
    """Monthly rows, with each quarter spread over its three months.

    A monthly row wins over a quarter's row in the same month; null prices
    stay null. Rows with other labels are dropped.
    """
    monthly = is_month_label("period")
    months = F.when(monthly, F.array(label_month("period"))).otherwise(
        F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)),
                    lambda k: F.add_months(quarter_first_month("period"), k)))
    spread = (preferred.filter(is_period_label("period"))
              .select("mnemonic", F.explode(months).alias("month"),
                      F.struct((~monthly).alias("from_quarter"), "price", "forecast_flag",
                               "source").alias("r")))
    best = spread.groupBy("mnemonic", "month").agg(F.min("r").alias("r"))
    return best.select("mnemonic", "month", F.col("r.price").alias("price"),
                       F.col("r.forecast_flag").alias("forecast_flag"),
                       F.col("r.source").alias("source"),
                       F.col("r.from_quarter").alias("from_quarter"))


def splice_forecast(expanded: DataFrame, forecast: DataFrame) -> DataFrame:
    """Monthly series extended to the horizon, source and calculated prices apart."""
    e = expanded.select("mnemonic", "month", F.col("price").alias("source_price"),
                        F.col("forecast_flag").alias("e_flag"), F.col("source").alias("e_source"),
                        F.lit(True).alias("has_source_row"))
    f = forecast.select("mnemonic", "month", "calc_price", F.col("forecast_flag").alias("f_flag"),
                        F.col("source").alias("f_source"), F.lit(True).alias("calculated"))
    joined = e.join(f, ["mnemonic", "month"], "full_outer")
    has_source_row = F.coalesce(F.col("has_source_row"), F.lit(False))
    return joined.select(
        "mnemonic", "month", "source_price", "calc_price",
        F.when(has_source_row, F.col("e_flag")).otherwise(F.col("f_flag")).alias("forecast_flag"),
        F.when(has_source_row, F.col("e_source")).otherwise(F.col("f_source")).alias("source"),
        F.coalesce(F.col("calculated"), F.lit(False)).alias("calculated"))


def extend_series(prices: DataFrame, as_of: dt.date, horizon: int = 3) -> DataFrame:
    """The whole chain from raw prices to the extended monthly series."""
    preferred = prefer_source(prices)
    latest = latest_period(preferred, as_of, horizon)
    calendar = forecast_calendar(latest, as_of, horizon)
    forecast = flat_forecast(calendar, recent_observations(preferred))
    return splice_forecast(expand_quarters(preferred), forecast)


def series_gaps(expanded: DataFrame) -> DataFrame:
    """Months without a row between each series' first and latest priced month.

    A month whose row has a null price is not a gap. The set of months gathered
    per series is bounded by the calendar, since ``expanded`` holds one row a month.
    """
    priced = F.when(F.col("price").isNotNull(), F.col("month"))
    spans = (expanded.groupBy("mnemonic")
             .agg(F.min(priced).alias("first"), F.max(priced).alias("last"),
                  F.collect_set("month").alias("months"))
             .filter(F.col("first").isNotNull()))
    calendar = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return spans.select("mnemonic", F.explode(F.array_except(calendar, F.col("months"))).alias("month"))


def backtest_flat_forecast(preferred: DataFrame, leads: tuple[int, ...] = (1, 2, 3), k: int = 3) -> DataFrame:
    """How far flat forecasts would have missed each actual price, per index and lead.

    The forecast of a month made ``lead`` months ahead is the mean of the ``k``
    newest actual observations dated at least ``lead`` months before it. Each
    observation carries the mean that holds from its month on; a target reads
    the latest one before it in a single pass over the series, so no target is
    joined with the observations before it.
    """
    observed = dated_observations(preferred).filter(F.col("forecast_flag") == "N")
    newest = Window.partitionBy("mnemonic").orderBy("month", F.col("is_quarter").desc())
    basis = newest.rowsBetween(1 - k, 0)
    means = observed.select(
        "mnemonic", "month", F.lit(0).alias("lead"), F.lit(None).cast("double").alias("actual"),
        (~F.col("is_quarter")).cast("int").alias("step"),
        (F.sum("price").over(basis).cast("double") / F.count("price").over(basis)).alias("mean"))
    targets = (expand_quarters(preferred)
               .filter((F.col("forecast_flag") == "N") & F.col("price").isNotNull())
               .select("mnemonic", "month", F.explode(F.array(*map(F.lit, leads))).alias("lead"),
                       F.col("price").cast("double").alias("actual"))
               .select("mnemonic", F.add_months("month", -F.col("lead")).alias("month"), "lead", "actual",
                       F.lit(2).alias("step"), F.lit(None).cast("double").alias("mean")))
    so_far = Window.partitionBy("mnemonic").orderBy("month", "step").rowsBetween(Window.unboundedPreceding, 0)
    error = F.col("forecast") - F.col("actual")
    return (means.unionByName(targets)
            .withColumn("forecast", F.last("mean", ignorenulls=True).over(so_far))
            .filter((F.col("lead") > 0) & F.col("forecast").isNotNull())
            .groupBy("mnemonic", "lead")
            .agg(F.count(F.lit(1)).alias("n_months"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error"),
                 F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("actual"))).alias("rel_error")))


# Copies of one row are re-expanded in blocks of at most this many rows, so a
# heavily repeated row is spread over tasks instead of landing in one.
REPEAT_BLOCK = 100_000


def validate_prices(prices: DataFrame, block: int = REPEAT_BLOCK) -> DataFrame:
    """Raw price rows that break a rule, with every rule they break, sorted.

    Rules: ``bad_period``, ``null_price``, ``bad_flag``, ``part_mismatch``,
    ``repeated_row`` (an identical row exists) and ``conflicting_price``
    (same mnemonic, period and source with another price, null counting as a
    value). Identical rows are counted with a map-side-combined aggregate and
    the per-source statistics come from a second one; both are keyed by
    distinct values, so no task sees a hot group whole. Each offending row
    is then given back as many times as it occurs.
    """
    cols = ["mnemonic", "period", "source", "price", "forecast_flag", "part"]
    copies = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    stats = (prices.groupBy("mnemonic", "period", "source")
             .agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                  F.count("price").alias("n_priced"), F.count(F.lit(1)).alias("n_all")))
    conflict = F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)) | (
        (F.col("n_priced") > 0) & (F.col("n_priced") < F.col("n_all")))
    keyed = copies.join(stats, ["mnemonic", "period", "source"], "left")
    issues = F.array_compact(F.array(
        F.when(~F.col("forecast_flag").isin("Y", "N") | F.col("forecast_flag").isNull(),
               F.lit("bad_flag")),
        F.when(~is_period_label("period"), F.lit("bad_period")),
        F.when(F.coalesce(conflict, F.lit(False)), F.lit("conflicting_price")),
        F.when(F.col("price").isNull(), F.lit("null_price")),
        F.when(~F.col("part").eqNullSafe(F.col("source")), F.lit("part_mismatch")),
        F.when(F.col("copies") > 1, F.lit("repeated_row"))))
    rejected = (keyed.select(*cols, "copies", F.array_sort(issues).alias("issues"))
                .filter(F.size("issues") > 0))
    blocks = rejected.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / block).cast("int")))
        .alias("b"))
    spread = blocks.repartition("mnemonic", "period", "source", "b")
    size = F.least(F.lit(block), F.col("copies") - F.col("b") * block)
    return spread.select("mnemonic", "period", "price", "forecast_flag", "source", "issues",
                         F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_n")).drop("_n")
