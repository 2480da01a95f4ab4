"""Proxy prices and the lagged input averages of each contract slot.

An index that ends early can be forecast from a substitute (proxy) index that
has a source price in the forecast month. Proxies never chain: only source
rows of the proxy count, never its own calculated forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.functions.periods import format_period, is_month_label
from pricelink.operators.averaging import SUM_TYPE, complete_windows, own_prices, running_sums
from pricelink.operators.lookups import DEFAULT_UOM
from pricelink.operators.skew import join_evenly, tasks_for


def best_proxy_prices(proxy_slots: DataFrame, calendar: DataFrame,
                      preferred: DataFrame) -> DataFrame:
    """Per contract input and forecast month, the best proxy with a price.

    Lowest priority wins, then the smaller proxy mnemonic, then the proxy
    unit (nulls last). The price is used as is.
    """
    wanted = (proxy_slots.filter(F.col("supplier").isNotNull() & F.col("mnemonic").isNotNull())
              .join(calendar, "mnemonic")
              .withColumn("period", format_period("month")))
    prices = (preferred.filter(F.col("price").isNotNull() & is_month_label("period"))
              .select(F.col("mnemonic").alias("proxy_mnemonic"), "period", "price"))
    ranked = wanted.join(prices, ["proxy_mnemonic", "period"]).select(
        "material_nbr", "supplier", "mnemonic", "month",
        F.struct("priority", "proxy_mnemonic", F.col("proxy_uom").isNull().alias("no_uom"),
                 "proxy_uom", "price").alias("r"))
    best = ranked.groupBy("material_nbr", "supplier", "mnemonic", "month").agg(
        F.min("r").alias("r"))
    return best.select("material_nbr", "supplier", "mnemonic", "month",
                       F.col("r.priority").alias("priority"),
                       F.col("r.proxy_mnemonic").alias("proxy_mnemonic"),
                       F.col("r.proxy_uom").alias("proxy_uom"), F.col("r.price").alias("price"))


def coverage(slots: DataFrame, proxy_slots: DataFrame, calendar: DataFrame, best: DataFrame) -> DataFrame:
    """Per contract input and forecast month, whether any of its proxies has a source price.

    ``n_proxies`` counts the distinct substitutes configured for the input.
    """
    key = ["material_nbr", "supplier", "mnemonic"]
    inputs = slots.filter(F.col("supplier").isNotNull()).select(*key).distinct()
    configured = proxy_slots.groupBy(*key).agg(F.count_distinct("proxy_mnemonic").cast("int").alias("n_proxies"))
    found = best.select(*key, "month", F.lit(True).alias("covered"))
    return (inputs.join(configured, key, "left").join(calendar, "mnemonic").join(found, [*key, "month"], "left")
            .select(*key, "month", F.coalesce("n_proxies", F.lit(0)).alias("n_proxies"),
                    F.coalesce("covered", F.lit(False)).alias("covered")))


#: Slots whose monthly averages are compared by one task; each has some hundred months.
SLOTS_PER_TASK = 1000
OUTPUT = ["avg_months", "delay_months", "month", "proxy_uom", "avg_price", "n_months",
          "first_month", "last_month", "forecast_flag", "provenance"]


def slot_averages(slots: DataFrame, extended: DataFrame, best_proxy: DataFrame,
                  carry: list[str] | None = None, own_unit: str | None = None) -> DataFrame:
    """Complete lagged averages of every contract slot per month, beside the columns of ``slots``.

    A window row's price is the source price, else the best proxy price,
    else the calculated forecast; rows priced by a proxy are averaged
    separately per proxy unit, and each such group must be complete.

    The running sums of an index serve all slots that use it. Only slots with
    proxy prices need sums of their own. A popular index is used by many
    contracts, so both joins are split by the rows that they make. ``carry`` names
    columns of ``extended`` to keep for each month. With ``own_unit``, a column of ``slots``, a
    substitute's unit is compared with the slot's own, so one window may hold months of both;
    ``proxy_uom`` is then the unit that all its months share.
    """
    carry = carry or []
    key = ["material_nbr", "supplier", "mnemonic"]
    proxied_inputs = best_proxy.select(*key).distinct()
    prices = own_prices(extended).select("mnemonic", "month", "price", "source_price", "forecast_flag", *carry)

    sums = running_sums(prices, ["mnemonic"], carry)
    # A slot of a few bytes becomes a row for each month, so the tasks follow the number of slots.
    tasks = tasks_for(slots)
    plain = join_evenly(slots.join(proxied_inputs, key, "left_anti"), sums, "mnemonic", tasks=tasks)

    proxy = best_proxy.select(*key, "month", F.col("price").cast(SUM_TYPE).alias("proxy_price"), "proxy_uom",
                              "proxy_mnemonic")
    used = F.col("source_price").isNull() & F.col("proxy_price").isNotNull()
    unit = F.when(used, F.col("proxy_uom"))
    if own_unit:
        unit = F.upper(F.coalesce(unit, own_unit))
    own = join_evenly(slots.join(proxied_inputs, key, "left_semi"), prices, "mnemonic", tasks=tasks).join(
        proxy, [*key, "month"], "left").withColumns({
            "price": F.when(used, F.col("proxy_price")).otherwise(F.col("price")),
            "proxy_uom": unit, "proxy_mnemonic": F.when(used, F.col("proxy_mnemonic"))})
    columns = [*slots.columns, *[c for c in OUTPUT if c not in slots.columns], *carry]
    return complete_windows(plain, carry).select(*columns).unionByName(
        complete_windows(running_sums(own, slots.columns, carry), carry).select(*columns))


def contract_input_averages(slots: DataFrame, extended: DataFrame, best_proxy: DataFrame) -> DataFrame:
    """``slot_averages`` of the distinct slots; those that differ only in their unit are one."""
    keys = ["material_nbr", "supplier", "slot", "mnemonic"]
    distinct = slots.select(*keys, "avg_months", "delay_months").distinct()
    return slot_averages(distinct, extended, best_proxy).select(*keys, *OUTPUT)


def same_unit_averages(slots: DataFrame, extended: DataFrame, best_proxy: DataFrame) -> DataFrame:
    """Lagged averages whose window rows share one unit label, whether own or substitute months.

    Labels are compared ignoring case, and a missing one is ``USD/MT``; no unit is converted.
    """
    keys = ["material_nbr", "supplier", "slot", "mnemonic"]
    label = F.upper(F.coalesce("uom", F.lit(DEFAULT_UOM))).alias("uom")
    distinct = slots.select(*keys, label, "avg_months", "delay_months").distinct()
    averages = slot_averages(distinct, extended, best_proxy, own_unit="uom").select(
        *keys, F.coalesce("proxy_uom", "uom").alias("uom"), "avg_months", "delay_months", "month", "avg_price",
        "first_month", "last_month", "forecast_flag", "provenance")
    # Equal rows come from slots that differ in their unit only. Dealt out by slot first, they meet in tasks
    # of a bounded size; otherwise each task would gather all its rows in memory before the shuffle.
    return averages.repartition(tasks_for(distinct, SLOTS_PER_TASK), *keys, "avg_months", "delay_months").distinct()
