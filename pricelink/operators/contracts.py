"""Contract configuration: input slots, proxy slots and their checks.

The configuration is wide (five input slots, six constants, three proxies per
row). It is turned into long rows with ``posexplode`` over an array of
structs, so every later step handles any number of slots the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelink.operators.base_prices import nan_to_null

N_INPUTS = 5
N_CONSTANTS = 6
N_PROXIES = 3
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0)?$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def window_setting(text, default: int) -> Column:
    """A window length or delay written as text; null when it is not a whole number.

    Null or ``NaN`` gives ``default``; ``3.0`` is 3 and `` 2`` is 2.
    """
    c = nan_to_null(text)
    stripped = _strip(c)
    number = F.regexp_extract(stripped, r"^([+-]?[0-9]+)", 1).try_cast("int")
    return F.when(c.isNull(), F.lit(default)).when(stripped.rlike(WHOLE_NUMBER), number)


def input_slots(formulas: DataFrame) -> DataFrame:
    """Every used input slot of every contract row (before de-duplication).

    Keeps ``valid_window``; callers drop slots whose length is below 1,
    whose delay is negative or whose window text is not a whole number.
    """
    slots = F.array(*[F.struct(
        F.lit(n).alias("slot"), F.col(f"input{n}").alias("mnemonic"),
        F.col(f"input{n}_uom").alias("uom"),
        F.col(f"input{n}_avg_months").alias("avg_text"),
        F.col(f"input{n}_delay_months").alias("delay_text")) for n in range(1, N_INPUTS + 1)])
    exploded = (formulas.filter(F.col("material_nbr").isNotNull()
                                & nan_to_null("material_nbr").isNotNull())
                .select("material_nbr", nan_to_null("supplier").alias("supplier"),
                        F.inline(slots))
                .filter(nan_to_null("mnemonic").isNotNull()))
    length = window_setting("avg_text", 1)
    delay = window_setting("delay_text", 0)
    return exploded.select(
        "material_nbr", "supplier", F.col("slot").cast("int").alias("slot"), "mnemonic",
        nan_to_null("uom").alias("uom"), length.alias("avg_months"), delay.alias("delay_months"),
        (length.isNotNull() & delay.isNotNull() & (length >= 1) & (delay >= 0)).alias("valid_window"))


def contract_input_slots(formulas: DataFrame) -> DataFrame:
    """Distinct used slots with a usable window length and delay."""
    return (input_slots(formulas).filter("valid_window").drop("valid_window").distinct())


def proxy_slots(proxies: DataFrame) -> DataFrame:
    """Distinct substitute indexes with their unit and priority."""
    slots = F.array(*[F.struct(
        F.lit(n).alias("priority"), F.col(f"proxy{n}").alias("proxy_mnemonic"),
        F.col(f"proxy{n}_uom").alias("proxy_uom")) for n in range(1, N_PROXIES + 1)])
    return (proxies.filter(F.col("material_nbr").isNotNull()
                           & nan_to_null("material_nbr").isNotNull())
            .select("material_nbr", nan_to_null("supplier").alias("supplier"),
                    nan_to_null("mnemonic").alias("mnemonic"), F.inline(slots))
            .filter(nan_to_null("proxy_mnemonic").isNotNull())
            .select("material_nbr", "supplier", "mnemonic",
                    F.col("priority").cast("int").alias("priority"), "proxy_mnemonic",
                    nan_to_null("proxy_uom").alias("proxy_uom"))
            .distinct())


def unpriced_inputs(slots: DataFrame, preferred: DataFrame) -> DataFrame:
    """Slots whose index has no priced row with a valid label."""
    from pricelink.operators.series import dated_observations
    priced = dated_observations(preferred).select("mnemonic").distinct()
    return (slots.join(priced, "mnemonic", "left_anti")
            .select("material_nbr", "supplier", "slot", "mnemonic"))


def uom_labels(formulas: DataFrame, proxies: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Every distinct non-null unit label used anywhere in the configuration."""
    cols = ([f"input{n}_uom" for n in range(1, N_INPUTS + 1)]
            + [f"constant{n}_uom" for n in range(1, N_CONSTANTS + 1)] + ["formula_uom"])
    parts = [formulas.select(F.explode(F.array(*cols)).alias("label")),
             proxies.select(F.explode(F.array(*[f"proxy{n}_uom" for n in range(1, N_PROXIES + 1)]))
                            .alias("label")),
             base_prices.select(F.col("base_price_uom").alias("label"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("label").isNotNull()).distinct()
