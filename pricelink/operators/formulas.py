"""Formula validation, evaluation and the configuration checks built on them.

Each distinct text is checked and turned into a small program once, on the
executors. Rows meet their program in a join and run it with built-in functions,
so the plan does not depend on the formulas, and no Python runs per priced row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pricelink.functions import formula as fx
from pricelink.operators.base_prices import nan_to_null
from pricelink.operators.contracts import N_INPUTS, window_setting
from pricelink.session import checkpointed


def _check_texts_batch(texts: pd.Series) -> pd.DataFrame:
    checked = [fx.check(t) for t in texts]
    return pd.DataFrame({
        "valid": [c.valid for c in checked], "operands": [list(c.operands) for c in checked],
        "program": [[dict(zip(("op", "takes", "arg"), step)) for step in c.program] for c in checked]})


def _check_texts(col: str) -> Column:
    udf = pandas_udf(_check_texts_batch,
                     f"struct<valid:boolean, operands:array<string>, program:{fx.PROGRAM_TYPE}>")
    return udf(col)


def formula_programs(formulas: DataFrame) -> DataFrame:
    """The program and operands of each distinct valid formula text.

    The table is stored, so a lost executor does not make later steps compile again.
    """
    texts = formulas.select("formula").filter(F.col("formula").isNotNull()).distinct()
    checked = texts.withColumn("c", _check_texts("formula")).filter("c.valid")
    return checkpointed(checked.select(F.col("formula").alias("formula_text"), F.col("c.program").alias("program"),
                                       F.col("c.operands").alias("formula_operands")))


def validate_formula_syntax(formulas: DataFrame) -> DataFrame:
    """One row per distinct non-null formula text: validity, issue, operands."""
    texts = formulas.select("formula").filter(F.col("formula").isNotNull()).distinct()
    checked = texts.withColumn("c", _check_texts("formula"))
    return checked.select(
        "formula", F.col("c.valid").alias("valid"),
        F.when(~F.col("c.valid"), F.lit("bad_formula")).alias("issue"),
        F.col("c.operands").alias("operands"))


def with_programs(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """``rows`` with the ``program`` and ``formula_operands`` of their ``formula``, null without a valid one.

    Rows that carry them already are left as they are: a contract meets its program once, not
    again with each of its months.
    """
    if "program" in rows.columns:
        return rows
    rows = rows.drop("formula_operands")
    return rows.join(programs, rows["formula"] == programs["formula_text"], "left").drop("formula_text")


def evaluate(df: DataFrame, programs: DataFrame, operands: dict[str, Column]) -> DataFrame:
    """Adds ``valid``, ``price`` and ``formula_operands`` by evaluating each row's ``formula``.

    ``operands`` maps each lower-case operand name to its Column. Invalid or
    missing formulas, errors Python would raise, and results that are not
    finite give a null price; the job itself never fails on a formula.
    """
    values = F.array(*[operands[o].cast("double") for o in fx.OPERANDS])
    return (with_programs(df, programs).withColumn("valid", F.col("program").isNotNull())
            .withColumn("price", fx.run_program(F.col("program"), values))
            .drop(*{"program"}.difference(df.columns)))


def stand_in_operands() -> dict[str, Column]:
    """Operand values used to exercise formulas without prices."""
    ops = {f"input{n}": F.lit(float(100 + n)) for n in range(1, 6)}
    ops.update({f"input{n}baseprice": F.lit(float(50 + n)) for n in range(1, 6)})
    ops.update({f"constant{n}": F.coalesce(F.col(f"constant{n}").cast("double"), F.lit(0.0))
                for n in range(1, 7)})
    ops["baseprice"] = F.lit(1000.0)
    return ops


def missing_operands(formulas: DataFrame, checked: DataFrame, clean_base: DataFrame) -> DataFrame:
    """Operands a valid formula uses that the contract row does not configure."""
    rows = (formulas.filter(F.col("material_nbr").isNotNull())
            .join(checked.filter("valid").select("formula", "operands"), "formula"))
    configured = {f"input{n}": nan_to_null(f"input{n}").isNotNull() for n in range(1, 6)}
    configured.update({f"input{n}baseprice": nan_to_null(f"input{n}").isNotNull()
                       for n in range(1, 6)})
    configured.update({f"constant{n}": F.col(f"constant{n}").isNotNull()
                       & ~F.isnan(F.col(f"constant{n}").cast("double")) for n in range(1, 7)})
    own = (clean_base.filter(~F.col("is_index") & F.col("supplier").isNotNull())
           .select(F.col("item").alias("_item"), F.col("supplier").alias("_sup")).distinct()
           .withColumn("_has_base", F.lit(True)))
    with_base = rows.join(own, (rows["material_nbr"] == own["_item"])
                          & (rows["supplier"] == own["_sup"]), "left")
    configured["baseprice"] = F.coalesce(F.col("_has_base"), F.lit(False))
    names = list(configured)
    flags = F.create_map(*[x for n in names for x in (F.lit(n), configured[n])])
    exploded = with_base.select("material_nbr", "supplier", "formula",
                                F.explode("operands").alias("operand"), flags.alias("_flags"))
    return (exploded.filter(~F.col("_flags")[F.col("operand")])
            .select("material_nbr", "supplier", "formula", "operand",
                    F.lit("missing_operand").alias("issue")))


def validate_contracts(formulas: DataFrame, checked: DataFrame) -> DataFrame:
    """Contract rows that would vanish or misprice, with every rule they break."""
    counts = (formulas.filter(F.col("material_nbr").isNotNull() & F.col("supplier").isNotNull())
              .groupBy(F.col("material_nbr").alias("_m"), F.col("supplier").alias("_s"))
              .agg(F.count(F.lit(1)).alias("_n")))
    valid = checked.select(F.col("formula").alias("_f"), F.col("valid").alias("_valid"))
    rows = (formulas.join(counts, (formulas["material_nbr"] == counts["_m"])
                          & (formulas["supplier"] == counts["_s"]), "left")
            .join(valid, formulas["formula"] == valid["_f"], "left"))
    bad_window = F.lit(False)
    for n in range(1, N_INPUTS + 1):
        length = window_setting(f"input{n}_avg_months", 1)
        delay = window_setting(f"input{n}_delay_months", 0)
        ok = length.isNotNull() & delay.isNotNull() & (length >= 1) & (delay >= 0)
        bad_window = bad_window | (nan_to_null(f"input{n}").isNotNull() & ~F.coalesce(ok, F.lit(False)))
    issues = F.array_compact(F.array(
        F.when(F.col("formula").isNull() | ~F.coalesce(F.col("_valid"), F.lit(False)),
               F.lit("bad_formula")),
        F.when(~F.coalesce(F.col("quarterly").isin("Y", "N"), F.lit(False)), F.lit("bad_quarterly")),
        F.when(bad_window, F.lit("bad_window")),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) > 1, F.lit("duplicate_contract")),
        F.when(nan_to_null("material_nbr").isNull(), F.lit("missing_material")),
        F.when(nan_to_null("supplier").isNull(), F.lit("missing_supplier")),
        F.when(nan_to_null("input1").isNull(), F.lit("no_input1"))))
    return (rows.select("material_nbr", "supplier", "formula", "quarterly",
                        F.array_sort(issues).alias("issues"))
            .filter(F.size("issues") > 0))


def conversion_factors(uom: DataFrame, fx_rates: DataFrame, period: str):
    """Unit ratio per upper-cased unit and FX rate per upper-cased currency in ``period``.

    Identical rows collapse; a key whose rows disagree fails the job when
    it is looked up.
    """
    ratios = (uom.filter((F.upper("target_uom") == "MT") & F.col("ratio").isNotNull())
              .groupBy(F.upper("uom").alias("unit"))
              .agg(F.min(F.col("ratio").cast("double")).alias("lo"),
                   F.max(F.col("ratio").cast("double")).alias("hi"))
              .select("unit", F.when(F.col("lo") == F.col("hi"), F.col("lo"))
                      .otherwise(F.raise_error(F.concat(F.lit("conflicting unit ratios for "),
                                                        F.col("unit")))).alias("ratio")))
    rates = (fx_rates.filter((F.col("period") == period) & F.col("rate").isNotNull())
             .groupBy(F.upper("target_currency").alias("currency"))
             .agg(F.min(F.col("rate").cast("double")).alias("lo"),
                  F.max(F.col("rate").cast("double")).alias("hi"))
             .select("currency", F.when(F.col("lo") == F.col("hi"), F.col("lo"))
                     .otherwise(F.raise_error(F.concat(F.lit("conflicting FX rates for "),
                                                       F.col("currency")))).alias("rate")))
    return ratios, rates


def standardize(df: DataFrame, uom_col: str, price_col: str, ratios: DataFrame,
                rates: DataFrame, out_col: str) -> DataFrame:
    """``price / ratio * rate`` keyed on a ``CUR/UNIT`` label; a missing factor is 1.

    The label splits at its first ``/``; without one it is a unit.
    """
    label = F.col(uom_col)
    has_slash = F.instr(label, "/") > 0
    currency = F.when(has_slash, F.substring_index(label, "/", 1))
    unit = F.when(has_slash, F.expr(f"substr({uom_col}, instr({uom_col}, '/') + 1)")).otherwise(label)
    staged = df.withColumn("_cur", currency).withColumn("_unit", unit)
    r = ratios.withColumnRenamed("unit", "_unit")
    x = rates.withColumnRenamed("currency", "_cur")
    joined = staged.join(r, "_unit", "left").join(x, "_cur", "left")
    ratio = F.coalesce(F.col("ratio"), F.lit(1.0))
    rate = F.when(F.col("_cur").isNull() | (F.col("_cur") == "USD"), F.lit(1.0)) \
        .otherwise(F.coalesce(F.col("rate"), F.lit(1.0)))
    return joined.withColumn(out_col, F.try_divide(F.col(price_col), ratio) * rate) \
        .drop("_cur", "_unit", "ratio", "rate")
