"""Comparing published price reports run by run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelink.functions.periods import label_month, quarter_start

CONTRACT_MONTH = ["material_nbr", "supplier", "period"]
# First and last day of an index range, its length and its delay: 2020-01-01 : 2020-02-29 (2/1)
INDEX_RANGE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) : ([0-9]{4}-[0-9]{2}-[0-9]{2}) \([0-9]+/[0-9]+\)\z"


def run_prices(reports: DataFrame, *more: Column) -> DataFrame:
    """One price in USD per tonne for each run and contract month.

    A report repeats the price on the rows of all inputs. It is null when no
    row has a finite price or when the rows disagree. ``more`` are further aggregates.
    """
    price = F.col("material_price_usd_mt")
    finite = F.when(~F.isnan(price) & (F.abs(price) < float("inf")), price)
    return (reports.groupBy("run_date", *CONTRACT_MONTH)
            .agg(F.min(finite).alias("lo"), F.max(finite).alias("hi"), *more)
            .withColumn("price", F.when(F.col("lo") == F.col("hi"), F.col("lo"))).drop("lo", "hi"))


def price_changes(reports: DataFrame) -> DataFrame:
    """How each contract month's price moved from one run to the next.

    Every price counts as the new one of its own run and as the old one of the
    run after it, so one aggregate lines both up. ``status`` is ``added``,
    ``removed``, ``unpriced``, ``unchanged`` or ``changed``.
    """
    # One row per report run: the only unpartitioned window, over the runs' dates alone.
    by_date = Window.orderBy("run_date")
    runs = reports.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(by_date).alias("before"), F.lead("run_date").over(by_date).alias("after"))
    sides = run_prices(reports).join(runs, "run_date").select(
        *CONTRACT_MONTH, "price", F.inline(F.array(
            F.struct(F.col("run_date").alias("run"), F.col("before").alias("previous"), F.lit(True).alias("is_new")),
            F.struct(F.col("after").alias("run"), F.col("run_date").alias("previous"), F.lit(False).alias("is_new")))))
    is_new = F.col("is_new")
    lined_up = (sides.filter(F.col("run").isNotNull() & F.col("previous").isNotNull())
                .groupBy("run", "previous", *CONTRACT_MONTH)
                .agg(F.max(F.when(~is_new, F.col("price"))).alias("old_price"),
                     F.max(F.when(is_new, F.col("price"))).alias("new_price"),
                     F.bool_and(is_new).alias("added"), F.bool_and(~is_new).alias("removed")))
    change = F.col("new_price") - F.col("old_price")
    status = (F.when(F.col("added"), "added").when(F.col("removed"), "removed")
              .when(change.isNull(), "unpriced").when(change == 0, "unchanged").otherwise("changed"))
    return lined_up.select(F.col("run").alias("run_date"), F.col("previous").alias("previous_run_date"),
                           *CONTRACT_MONTH, "old_price", "new_price", change.alias("change"), status.alias("status"))


def forecast_accuracy(reports: DataFrame) -> DataFrame:
    """Every forecast price beside the actual price that a later run published.

    A run's price is a forecast if any of its rows is. The actual is the one of the
    latest run that has one. ``lead`` counts the months from the run to the priced month.
    """
    is_forecast = F.bool_or(F.col("forecast_flag") == "Y").alias("is_forecast")
    prices = (run_prices(reports, is_forecast).filter(F.col("price").isNotNull())
              .withColumn("is_forecast", F.coalesce("is_forecast", F.lit(False))))
    actual = F.when(~F.col("is_forecast"), F.struct("run_date", "price"))
    month = label_month("period")
    lead = (F.year(month) - F.year("run_date")) * 12 + F.month(month) - F.month("run_date")
    error = F.col("price") - F.col("actual.price")
    return (prices.withColumn("actual", F.max(actual).over(Window.partitionBy(*CONTRACT_MONTH)))
            .filter(F.col("is_forecast") & (F.col("run_date") < F.col("actual.run_date")))
            .select("run_date", *CONTRACT_MONTH, lead.alias("lead"), F.col("actual.run_date").alias("actual_run_date"),
                    F.col("price").alias("forecast"), F.col("actual.price").alias("actual"), error.alias("error"),
                    F.when(F.col("actual.price") != 0, error / F.abs("actual.price")).alias("rel_error")))


def _range_months(label: Column) -> Column:
    """The months of an index range, as their first days; none for a text of another shape."""
    first, last = (F.trunc(F.regexp_extract(label, INDEX_RANGE, n).try_cast("date"), "month") for n in (1, 2))
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    return F.coalesce(months, F.array().cast("array<date>"))


def restated_prices(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Published prices that rest on index months revised after their run, with the number of such months.

    ``revisions`` has ``mnemonic``, ``period`` and ``revised_on``. A quarterly contract holds its
    inputs, so its price rests on the ranges of the earliest month that the run reports for the quarter.
    """
    rows = reports.select("run_date", *CONTRACT_MONTH, "mnemonic", "quarterly", "index_range").distinct()
    rows = rows.withColumn("quarter", quarter_start(label_month("period")))
    quarter = Window.partitionBy("run_date", "material_nbr", "supplier", "mnemonic", "quarter")
    rows = rows.withColumn("earliest", F.min("period").over(quarter))
    held = F.collect_set(F.when(F.col("period") == F.col("earliest"), F.col("index_range"))).over(quarter)
    rows = rows.withColumn("held", F.when(F.col("quarter").isNotNull(), held))
    ranges = F.when(F.col("quarterly") == "Y", F.col("held")).otherwise(F.array("index_range"))
    key = ["run_date", *CONTRACT_MONTH, "mnemonic"]
    months = rows.withColumn("ranges", ranges).select(*key, F.explode("ranges").alias("range")).distinct().select(
        *key, F.explode(_range_months(F.col("range"))).alias("month")).distinct()
    latest = (revisions.groupBy("mnemonic", label_month("period").alias("month"))
              .agg(F.max("revised_on").alias("revised_on")))
    return (months.join(latest, ["mnemonic", "month"]).filter(F.col("revised_on") > F.col("run_date"))
            .groupBy(*key).agg(F.count("*").cast("int").alias("n_revised")))
