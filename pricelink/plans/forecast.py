"""The price forecast: from index prices and contracts to the per-input price report.

``forecast_material_prices`` is one lazy plan: the index series are extended
with flat and proxy forecasts, averaged over each contract input's lagged
window, lined up per contract and month, harmonized to USD per tonne when
units are mixed, held per quarter for quarterly contracts, priced by the
contract's own formula, standardized, and exploded to one row per input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.operators import base_prices as bp
from pricelink.operators import contracts, formulas as fo, lookups, pricing, proxies, series, strict
from pricelink.plans.index_series import HORIZON, RUN_DATE
from pricelink.session import checkpointed, run_folder
from pricelink.sources import sinks
from pricelink.sources.tables import read_table

REPORT_COLUMNS = [
    "MaterialNumber", "MaterialDescription", "MaterialOwner", "Supplier", "IndexMnemonic",
    "InputNumber", "IndexRange", "IndexPrice", "IndexPriceStandartUOM", "IndexUOM", "Date",
    "MaterialPriceStandartUOM", "MaterialPrice", "FormulaUOM", "ForecastFlag", "Quarterly", "Formula"]


@dataclass
class Inputs:
    prices: DataFrame
    formulas: DataFrame
    base_prices: DataFrame
    proxies: DataFrame
    fx_rates: DataFrame
    uom_ratios: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(*[read_table(spark, root, n) for n in (
            "index_prices", "formulas", "base_prices", "proxies", "fx_rates", "uom_ratios")])


class Forecast:
    """The stages of one forecast run, each a lazy DataFrame."""

    def __init__(self, inputs: Inputs, as_of: dt.date = RUN_DATE, horizon: int = HORIZON):
        self.inputs = inputs
        # Read by several later steps, and small beside the contracts' months.
        preferred = checkpointed(series.prefer_source(inputs.prices))
        calendar = series.forecast_calendar(series.latest_period(preferred, as_of, horizon), as_of, horizon)
        forecast = series.flat_forecast(calendar, series.recent_observations(preferred))
        extended = series.splice_forecast(series.expand_quarters(preferred), forecast)
        self.clean_base = checkpointed(bp.clean_base_prices(inputs.base_prices))
        self.clean_fx = lookups.clean_fx_rates(inputs.fx_rates)
        self.clean_uom = lookups.clean_uom_ratios(inputs.uom_ratios)
        self.units = pricing.unit_map(self.clean_uom)
        based = bp.index_base_price_by_month(extended, self.clean_base)
        self.extended = checkpointed(based.withColumn(
            "base_unit", pricing.read_unit(F.col("base_price_uom"), self.units)))
        self.best_proxy = checkpointed(proxies.best_proxy_prices(
            contracts.proxy_slots(inputs.proxies), calendar, preferred))
        self.contract_rows = pricing.contracts(inputs.formulas)

    def averages(self) -> DataFrame:
        slots = pricing.contract_slots(self.contract_rows, self.units)
        return proxies.slot_averages(slots, self.extended, self.best_proxy, ["base_price", "base_unit"])

    def formula_inputs(self, strictly: bool = False, programs: DataFrame | None = None,
                       carry: Iterable[str | Column] = ()) -> DataFrame:
        """Each contract's months; they keep the contract's program, if there are ``programs``, and the columns to ``carry``."""
        rows = self.contract_rows
        if programs is not None:
            rows, carry = fo.with_programs(rows, programs), ["program", "formula_operands", *carry]
        return pricing.with_operands(pricing.assemble_inputs(
            rows, self.averages(), self.clean_base, self.units, carry), strictly)

    def harmonized(self, strictly: bool = False, programs: DataFrame | None = None,
                   carry: Iterable[str | Column] = ()) -> DataFrame:
        return pricing.harmonize(self.formula_inputs(strictly, programs, carry), lookups.pivot_fx_rates(self.clean_fx),
                                 self.units, strictly)

    def held(self, strictly: bool = False, programs: DataFrame | None = None,
             carry: Iterable[str | Column] = ()) -> DataFrame:
        """Rows ready for pricing; ``strictly`` keeps what is missing as null."""
        return pricing.hold_quarterly(self.harmonized(strictly, programs, carry))

    def priced(self) -> DataFrame:
        programs = fo.formula_programs(self.contract_rows)
        evaluated = fo.evaluate(self.held(programs=programs, carry=["material_description", "material_owner"]),
                                programs, pricing.operand_columns())
        issues = F.array_compact(F.concat(F.col("issues"), F.array(
            F.when(~F.col("valid"), F.lit("bad_formula")),
            F.when(F.arrays_overlap("formula_operands", "unset"), F.lit("missing_operand")))))
        evaluated = (evaluated.withColumn("issues", F.array_distinct(issues))
                     .drop("formula_operands", "unset")
                     .withColumn("formula_uom_used", F.coalesce(F.upper(F.get("ops", F.lit(0))["label"]),
                                                                F.lit(pricing.DEFAULT_UOM))))
        return pricing.standardize_monthly(evaluated, "formula_uom_used", "price", self.clean_uom,
                                           self.clean_fx, "price_usd_mt", "issues")

    def report(self) -> DataFrame:
        rows = pricing.report_rows(self.priced())
        standard = pricing.standardize_monthly(rows, "IndexUOM", "IndexPrice", self.clean_uom,
                                               self.clean_fx, "IndexPriceStandartUOM")
        return standard.select(*REPORT_COLUMNS, "issues").distinct()


# By how much the shocked index rises.
RISE = 0.1


def _forecast(spark: SparkSession, root: str) -> Forecast:
    return Forecast(Inputs.read(spark, root))


def assemble_formula_inputs(spark: SparkSession, root: str) -> DataFrame:
    """One formula-input row per contract and month, inputs lined up by slot."""
    inputs = F.transform("inputs", lambda s: F.struct(
        s["slot"], s["mnemonic"], s["range"], s["value"], s["unit"]["label"].alias("uom"), s["base_price"],
        s["base_unit"]["label"].alias("base_price_uom"), s["flag"], s["provenance"]))
    return _forecast(spark, root).formula_inputs().select(
        "contract_id", "material_nbr", "supplier", "month", "forecast_flag", inputs.alias("inputs"),
        F.col("ops.value").alias("op_values"), F.col("ops.unit.label").alias("op_labels"), "base_price", "base_price_uom",
        "formula", "formula_uom", "quarterly")


def harmonize_units(spark: SparkSession, root: str) -> DataFrame:
    """Formula-input rows with mixed units converted to USD per tonne."""
    return _forecast(spark, root).harmonized().select(
        "contract_id", "material_nbr", "supplier", "month", "mixed",
        F.col("ops.value").alias("op_values"), F.col("ops.label").alias("op_labels"), "issues")


def hold_quarterly_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Formula inputs with quarterly contracts held at their quarter's first month."""
    return _forecast(spark, root).held().select(
        "contract_id", "material_nbr", "supplier", "month", "quarterly",
        F.col("ops.value").alias("op_values"), F.col("ops.label").alias("op_labels"))


def material_monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly material price of every contract, in its formula unit and in USD per tonne."""
    return _forecast(spark, root).priced().select(
        "material_nbr", "supplier", "month", "forecast_flag", "formula", "valid", "price",
        F.col("formula_uom_used").alias("formula_uom"), "price_usd_mt", "quarterly", "issues")


def explode_report_by_input(spark: SparkSession, root: str) -> DataFrame:
    """The price report: one row per contract, month and used input."""
    return _forecast(spark, root).report()


def standardize_index_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each reported index price in USD per tonne, keyed on the index's unit."""
    return _forecast(spark, root).report().select(
        "MaterialNumber", "Supplier", "IndexMnemonic", "InputNumber", "Date", "IndexPrice",
        "IndexUOM", "IndexPriceStandartUOM")


def forecast_material_prices(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: the 17-column price report (plus its issues)."""
    return _forecast(spark, root).report()


def trace_price_operands(spark: SparkSession, root: str) -> DataFrame:
    """The operand values behind each contract's monthly price."""
    run = _forecast(spark, root)
    programs = fo.formula_programs(run.contract_rows)
    return strict.operands(run.held(strictly=True, programs=programs), programs)


def strict_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly contract prices without stand-ins: no price, and the reasons, where a number is missing."""
    run = _forecast(spark, root)
    programs = fo.formula_programs(run.contract_rows)
    priced = strict.price(run.held(strictly=True, programs=programs), programs, run.units)
    return priced.select(*strict.RESULT, "price", "price_uom", "price_usd_mt", "forecast_flag", "issues")


def index_shock_impact(spark: SparkSession, root: str, rise: float = RISE) -> DataFrame:
    """How far each contract's monthly price moves when one of its indexes rises."""
    run = _forecast(spark, root)
    programs = fo.formula_programs(run.contract_rows)
    priced = strict.price(run.held(strictly=True, programs=programs, carry=[strict.indexes()]), programs, run.units)
    return strict.shock(priced, run.contract_rows, programs, rise)


def export_price_report(report: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> bool:
    """Publish the report as CSV with a header; an empty report keeps the previous one."""
    return sinks.export_csv(report.select(*REPORT_COLUMNS), path, single_file, compression)


def published_price_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the report as gzipped CSV files under ``path``; returns them as read back (17 columns).

    The report repeats its texts every month, so compressed it takes a small part of the room.

    Without a ``path`` the files go to a new folder under the shared work folder.
    """
    path = path or run_folder(spark, "price_report")
    report = forecast_material_prices(spark, root).select(*REPORT_COLUMNS)
    return sinks.read_csv(spark, path, report.schema) if export_price_report(report, path, compression="gzip") else report
