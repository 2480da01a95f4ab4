"""Loading the contract configuration workbook into the configuration tables.

The workbook has the sheets ``Formulas``, ``BasePrices`` and
``ProxyIndexes``; the unit workbook has ``UOM Conversion``. Each sheet's
first row is its header, and columns are bound by header name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelink.sources import xlsx

N_INPUTS = 5
N_CONSTANTS = 6
N_PROXIES = 3


def _formula_columns() -> list[tuple[str, str, str]]:
    # Header names of the Formulas sheet, in sheet order.
    cols = [("Material Nbr", "material_nbr", "string"),
            ("Material Description", "material_description", "string"),
            ("Material Owner", "material_owner", "string"), ("Supplier", "supplier", "string")]
    for n in range(1, N_INPUTS + 1):
        cols += [(f"Input{n}", f"input{n}", "string"), (f"Input{n} UOM", f"input{n}_uom", "string"),
                 (f"Input{n} Avg (Month)", f"input{n}_avg_months", "string"),
                 (f"Input{n} Delay (Month)", f"input{n}_delay_months", "string")]
    for n in range(1, N_CONSTANTS + 1):
        cols += [(f"Constant{n}", f"constant{n}", "float"),
                 (f"Constant{n} UOM", f"constant{n}_uom", "string")]
    return cols + [("Formula", "formula", "string"), ("Formula UOM", "formula_uom", "string"),
                   ("Quarterly", "quarterly", "string")]


# Header names of the BasePrices sheet.
BASE_PRICE_COLUMNS = [
    ("Mnemonic/Material Number", "item", "string"), ("Supplier", "supplier", "string"),
    ("EffectiveDate", "effective_date", "string"), ("ExpiresDate", "expires_date", "string"),
    ("BasePrice", "base_price", "float"), ("BasePrice UOM", "base_price_uom", "string"),
    ("Price Q[0]", "price_q0", "float")]


def _proxy_columns() -> list[tuple[str, str, str]]:
    # Header names of the ProxyIndexes sheet.
    cols = [("Material Nbr", "material_nbr", "string"), ("Material Owner", "material_owner", "string"),
            ("Supplier", "supplier", "string"), ("Mnemonic", "mnemonic", "string")]
    for n in range(1, N_PROXIES + 1):
        cols += [(f"ProxyMnemonic{n}", f"proxy{n}", "string"),
                 (f"ProxyMnemonic{n}UOM", f"proxy{n}_uom", "string")]
    return cols


FORMULA_COLUMNS = _formula_columns()
PROXY_COLUMNS = _proxy_columns()
# Header names of the UOM Conversion sheet.
UOM_COLUMNS = [("UOM", "uom", "string"), ("TargetUOM", "target_uom", "string"),
               ("Ratio", "ratio", "float")]
SHEETS = {"Formulas": ("formulas", FORMULA_COLUMNS),
          "BasePrices": ("base_prices", BASE_PRICE_COLUMNS),
          "ProxyIndexes": ("proxies", PROXY_COLUMNS),
          "UOM Conversion": ("uom_ratios", UOM_COLUMNS)}


def load_sheet(files: DataFrame, sheet: str) -> DataFrame:
    """The table of one sheet, gathered from all workbook files in ``files``.

    ``files`` is a listing from :func:`pricelink.sources.xlsx.scan_landing_files`.
    """
    return xlsx.sheet_table(files, sheet, SHEETS[sheet][1])


def load_contract_config(files: DataFrame) -> dict[str, DataFrame]:
    """``formulas``, ``base_prices``, ``proxies`` and ``uom_ratios`` from the workbook files."""
    return {table: load_sheet(files, sheet) for sheet, (table, _) in SHEETS.items()}


def combined_config(files: DataFrame) -> DataFrame:
    """All configuration rows in one table; ``config_table`` names the table that each belongs to."""
    parts = [table.select(F.lit(name).alias("config_table"), "*")
             for name, table in load_contract_config(files).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
