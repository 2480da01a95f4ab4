"""The price forecast on a small hand-priced example, and plan checks.

All values are made up for the test. ``as_of`` is 2020-04-17, so forecasts
run to 2020-07; prices are from source FEED, ``Y`` marks a source forecast.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricelink.plans import forecast as fc

AS_OF = dt.date(2020, 4, 17)
FORMULA_COLS = (["material_nbr", "material_description", "material_owner", "supplier"]
                + [f"input{n}{s}" for n in range(1, 6)
                   for s in ["", "_uom", "_avg_months", "_delay_months"]]
                + [f"constant{n}{s}" for n in range(1, 7) for s in ["", "_uom"]]
                + ["formula", "formula_uom", "quarterly"])


def _formula(material, inputs, constants, formula, quarterly):
    row = {c: None for c in FORMULA_COLS}
    row.update(material_nbr=material, material_description=f"{material} desc",
               material_owner="OWN", supplier="SUP", formula=formula, formula_uom="USD/MT",
               quarterly=quarterly)
    for n, (mnemonic, uom, avg, delay) in enumerate(inputs, 1):
        row.update({f"input{n}": mnemonic, f"input{n}_uom": uom, f"input{n}_avg_months": avg,
                    f"input{n}_delay_months": delay})
    for n, (value, uom) in enumerate(constants, 1):
        row.update({f"constant{n}": value, f"constant{n}_uom": uom})
    return tuple(row[c] for c in FORMULA_COLS)


EXAMPLE_FORMULAS = [
    ("M1", [("ALPHA", "USD/MT", "2", "1")], [(10.0, "USD/MT")], "Input1*0.5+Constant1", "N"),
    ("M2", [("ALPHA", "USD/MT", None, None)], [], "BasePrice*Input1/Input1BasePrice", "Y"),
    ("M3", [("BETA", "EUR/KG", "1", "0")], [], "Input1*2", "N"),
    ("M4", [("ALPHA", "USD/MT", "1", "0"), ("BETA", "EUR/KG", "1", "0")], [], "Input1+Input2", "N"),
]


@pytest.fixture(scope="module")
def example(spark):
    return fc.Forecast(_example_inputs(spark, EXAMPLE_FORMULAS), AS_OF, 3)


def _example_inputs(spark, contracts):
    prices = []
    for m, v in zip(range(1, 6), [100, 110, 120, 130, 140]):
        prices.append(("ALPHA", f"2020-0{m}", Decimal(v), "Y" if m == 5 else "N", "FEED", "FEED"))
    for m, v in zip(range(1, 5), [1, 2, 3, 4]):
        prices.append(("BETA", f"2020-0{m}", Decimal(v), "N", "FEED", "FEED"))
    prices += [("PROXY", "2020-05", Decimal(5), "Y", "FEED", "FEED"),
               ("PROXY", "2020-06", Decimal(6), "Y", "FEED", "FEED"),
               ("ALPHA", "2020-02", Decimal(999), "N", "Manual-1", "Manual-1")]
    fx = [(f"2020-0{m}", "EUR", r) for m, r in zip(range(1, 7), [1.1, 1.2, 1.25, 1.5, 1.5, 1.5])]
    uom = [("KG", "MT", 0.001), ("MT", "MT", 1.0)]
    base = [("ALPHA", None, None, "2020-04-01", 100.0, "USD/MT", None),
            ("ALPHA", None, "2020-04-01", None, 125.0, "USD/MT", None),
            ("M2", "SUP", None, None, 1000.0, "USD/MT", None)]
    proxies = [("M3", "OWN", "SUP", "BETA", "ABSENT", "EUR/KG", "PROXY", "EUR/KG", None, None)]
    formulas = [_formula(*c) for c in contracts]
    formula_schema = ", ".join(f"{c} {'float' if c.startswith('constant') and not c.endswith('uom') else 'string'}"
                               for c in FORMULA_COLS)
    inputs = fc.Inputs(
        prices=spark.createDataFrame(prices, "mnemonic string, period string, price decimal(38,18), "
                                             "forecast_flag string, source string, part string"),
        formulas=spark.createDataFrame(formulas, formula_schema),
        base_prices=spark.createDataFrame(base, "item string, supplier string, effective_date string, "
                                                "expires_date string, base_price float, "
                                                "base_price_uom string, price_q0 float"),
        proxies=spark.createDataFrame(proxies, "material_nbr string, material_owner string, "
                                               "supplier string, mnemonic string, proxy1 string, "
                                               "proxy1_uom string, proxy2 string, proxy2_uom string, "
                                               "proxy3 string, proxy3_uom string"),
        fx_rates=spark.createDataFrame(fx, "period string, target_currency string, rate float"),
        uom_ratios=spark.createDataFrame(uom, "uom string, target_uom string, ratio float"))
    return inputs


EXPECTED = {
    "M1": {3: 62.5, 4: 67.5, 5: 72.5, 6: 77.5, 7: 75.0},
    "M2": {1: 1000, 2: 1000, 3: 1000, 4: 1040, 5: 1040, 6: 1040, 7: 960},
    "M3": {1: 2, 2: 4, 3: 6, 4: 8, 5: 10, 6: 12, 7: 6},
    "M4": {1: 1200, 2: 2510, 3: 3870, 4: 6130, 5: 4640, 6: 4620, 7: 3120},
}
M3_STANDARD = {1: 2200, 2: 4800, 3: 7500, 4: 12000, 5: 15000, 6: 18000, 7: 6000}
FORECAST_MONTHS = {"M1": {6, 7}, "M2": {5, 6, 7}, "M3": {5, 6, 7}, "M4": {5, 6, 7}}


def test_material_prices(example):
    rows = example.priced().collect()
    got = {}
    for r in rows:
        got.setdefault(r["material_nbr"], {})[r["month"].month] = r
    assert {m: {k: pytest.approx(v["price"], rel=1e-6) for k, v in months.items()}
            for m, months in got.items()} == EXPECTED
    for material, months in got.items():
        assert {k for k, v in months.items() if v["forecast_flag"] == "Y"} == FORECAST_MONTHS[material]
    assert {k: pytest.approx(v["price_usd_mt"], rel=1e-6) for k, v in got["M3"].items()} == M3_STANDARD
    assert "missing_fx" in got["M3"][7]["issues"] and "missing_fx" in got["M4"][7]["issues"]
    assert not got["M3"][6]["issues"]


def test_report(example):
    rows = example.report().collect()
    assert len(rows) == 33
    m1 = [r for r in rows if r["MaterialNumber"] == "M1" and r["Date"] == "2020-03"]
    assert m1[0]["IndexRange"] == "2020-01-01 : 2020-02-29 (2/1)"
    m4 = {(r["Date"], r["InputNumber"]): r for r in rows if r["MaterialNumber"] == "M4"}
    slot2 = m4[("2020-07", 2)]
    assert slot2["IndexPrice"] == pytest.approx(3000) and slot2["IndexUOM"] == "EUR/MT"
    assert all(r["InputNumber"] in (1, 2) for r in rows)


def test_plan_has_no_python_rows_or_cartesian(example):
    plan = example.report()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


HARMONIZE_CASES = [
    ((2, "EUR/KG"), (3, "EUR/KG"), (2, "EUR/KG"), (3, "EUR/KG"), []),
    ((2, "EUR/KG"), (100, "USD/MT"), (2500, "USD/MT"), (100, "USD/MT"), []),
    ((2, "EUR/KG"), (0.5, None), (2500, "USD/MT"), (0.5, "USD/MT"), []),
    ((2, "EUR/KG"), (0, "USD/MT"), (2, "EUR/KG"), (0, "USD/MT"), []),
    ((2, "EUR/KG"), (4, "EUR"), (2, "EUR/KG"), (4, "EUR"), []),
    ((4, "EUR"), (2, "EUR/KG"), (5, "USD"), (2500, "USD/MT"), []),
    ((3, "USD/MMBtu"), (100, "USD/MT"), (3, "USD/MMBtu"), (100, "USD/MT"), []),
    ((3, "USD/MMBtu"), (2, "EUR/KG"), (3, "USD/MT"), (2500, "USD/MT"), []),
    ((2, "XXX/KG"), (100, "USD/MT"), (2000, "XXX/MT"), (100, "USD/MT"), ["missing_fx"]),
]


def test_windows_split_by_proxy_unit(spark):
    contracts = [("M3", [("BETA", "EUR/KG", "2", "0")], [], "Input1*2", "N")]
    run = fc.Forecast(_example_inputs(spark, contracts), AS_OF, 3)
    months = sorted(r["month"].month for r in run.averages().collect())
    assert months == [2, 3, 4, 6]


def test_same_index_in_two_slots_gives_one_row_per_month(spark):
    contracts = [("M5", [("ALPHA", "USD/MT", "1", "0"), ("ALPHA", "USD/MT", "3", "1")], [],
                  "Input1+Input2", "N")]
    run = fc.Forecast(_example_inputs(spark, contracts), AS_OF, 3)
    rows = run.priced().collect()
    months = [r["month"].month for r in rows]
    assert sorted(months) == list(range(1, 8))
    by_month = {r["month"].month: r["price"] for r in rows}
    # Month 05: 140 plus the mean of months 02..04 (110, 120, 130).
    assert by_month[5] == pytest.approx(140 + 120)
    assert by_month[1] == pytest.approx(100)
