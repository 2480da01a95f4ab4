"""Configuration checks: inputs whose conversion would silently use a factor of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.functions.periods import format_period
from pricelink.operators.lookups import TONNE, split_labels

USD = "USD"


def _split_slots(slots: DataFrame, uom: DataFrame) -> DataFrame:
    labelled = slots.filter(F.col("uom").isNotNull())
    labels = labelled.select(F.col("uom").alias("label")).distinct()
    split = split_labels(labels, uom)
    return labelled.join(split, labelled["uom"] == split["label"]).drop("label")


def missing_uom(slots: DataFrame, uom: DataFrame, clean_uom: DataFrame) -> DataFrame:
    """Slots whose unit has no usable (non-conflicting) ratio to tonnes."""
    usable = clean_uom.filter(~F.col("conflict")).select("unit")
    return (_split_slots(slots, uom)
            .filter(F.col("takes_part") & F.col("unit").isNotNull() & (F.col("unit") != TONNE))
            .join(usable, "unit", "left_anti")
            .select("material_nbr", "supplier", "slot", "mnemonic", "uom", "unit",
                    F.lit("missing_uom").alias("issue")))


def missing_fx(slots: DataFrame, uom: DataFrame, clean_fx: DataFrame,
               extended: DataFrame) -> DataFrame:
    """Slot months whose currency has no usable FX rate in that month."""
    foreign = (_split_slots(slots, uom)
               .filter(F.col("takes_part") & F.col("currency").isNotNull()
                       & (F.col("currency") != USD)))
    months = foreign.join(extended.select("mnemonic", "month"), "mnemonic")
    usable = clean_fx.filter(~F.col("conflict")).select("period", "currency")
    return (months.withColumn("period", format_period("month"))
            .join(usable, ["period", "currency"], "left_anti")
            .select("material_nbr", "supplier", "slot", "mnemonic", "month", "currency",
                    F.lit("missing_fx").alias("issue")))
