"""Contract configuration and lookup jobs against their SQL statements."""

from __future__ import annotations

import pytest

from pricelink.operators import contracts
from pricelink.plans import contracts as jobs

from .compare import check_against_sql

CASES = [
    (jobs.clean_fx_rates, jobs.CLEAN_FX_RATES_SQL),
    (jobs.extend_fx_rates, jobs.EXTEND_FX_RATES_SQL),
    (jobs.clean_uom_ratios, jobs.CLEAN_UOM_RATIOS_SQL),
    (jobs.pivot_fx_rates, jobs.PIVOT_FX_RATES_SQL),
    (jobs.split_uom_labels, jobs.SPLIT_UOM_LABELS_SQL),
    (jobs.contract_input_slots, jobs.CONTRACT_INPUT_SLOTS_SQL),
    (jobs.proxy_slots, jobs.PROXY_SLOTS_SQL),
    (jobs.unpriced_contract_inputs, jobs.UNPRICED_CONTRACT_INPUTS_SQL),
    (jobs.missing_uom_issues, jobs.MISSING_UOM_ISSUES_SQL),
    (jobs.missing_fx_issues, jobs.MISSING_FX_ISSUES_SQL),
    (jobs.best_proxy_prices, jobs.BEST_PROXY_PRICES_SQL),
    (jobs.proxy_coverage, jobs.PROXY_COVERAGE_SQL),
    (jobs.contract_input_averages, jobs.CONTRACT_INPUT_AVERAGES_SQL),
    (jobs.material_base_prices_by_month, jobs.MATERIAL_BASE_PRICES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    n = check_against_sql(job(spark, root), duck, sql)
    assert n > 0


def test_window_settings(spark):
    rows = [("M", "S", "IDX", None, text, None) for text in ["3", "3.0", " 2", "0", "three", None, "NaN"]]
    cols = ["material_nbr", "supplier", "input1", "input1_uom", "input1_avg_months",
            "input1_delay_months"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for n in range(2, 6):
        for suffix in ["", "_uom", "_avg_months", "_delay_months"]:
            df = df.withColumn(f"input{n}{suffix}", df["input1_uom"])
    got = sorted(r["avg_months"] for r in contracts.contract_input_slots(df).collect())
    assert got == [1, 2, 3]


def test_windows_beyond_any_series(spark):
    import datetime as dt

    from pricelink.operators import proxies
    months = [(dt.date(2020, m, 1), float(m)) for m in range(1, 4)]
    extended = spark.createDataFrame([("I", m, p, None, "N") for m, p in months],
                                     "mnemonic string, month date, source_price double, calc_price double, "
                                     "forecast_flag string")
    none = spark.createDataFrame([], "material_nbr string, supplier string, mnemonic string, month date, "
                                     "price decimal(38,18), proxy_uom string, proxy_mnemonic string")
    # Made-up settings: the largest length and delay that a contract can ask for, and a usual window.
    slots = spark.createDataFrame([("A", "S", 1, "I", 2**31 - 1, 0), ("B", "S", 1, "I", 1, 2**31 - 1),
                                   ("C", "S", 1, "I", 3, 0)],
                                  "material_nbr string, supplier string, slot int, mnemonic string, "
                                  "avg_months int, delay_months int")
    rows = proxies.contract_input_averages(slots, extended, none).collect()
    assert [(r["month"], r["avg_price"]) for r in rows if r["material_nbr"] == "C"] == [(dt.date(2020, 3, 1), 2.0)]
    assert [r["avg_price"] for r in rows if r["material_nbr"] == "B"] == [None] * 3
    assert not [r for r in rows if r["material_nbr"] == "A"]
