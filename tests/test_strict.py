"""Prices without stand-ins, their operands and index shocks, on the hand-priced example."""

import datetime as dt
from decimal import Decimal

import pytest
from pricelink.operators import proxies
from pricelink.plans import contracts as jobs

# Made-up contracts with something missing: a constant, a readable formula, a ratio of the price's own unit.
BROKEN = [
    ("N1", [("ALPHA", "USD/MT", "1", "0")], [], "Input1+Constant2", "N"),
    ("N2", [("ALPHA", "USD/MT", "1", "0")], [], "SUM(Input1)", "N"),
    ("N3", [("ALPHA", "USD/BBL", "1", "0")], [], "Input1", "N"),
    ("N4", [("ALPHA", "USD/MT/Q", "1", "0")], [], "Input1", "N"),
    ("N5", [("ALPHA", "USD/MT", "1", "0")], [], "Input1 if Input1 else Constant2", "N"),
]


def test_window_of_own_and_substitute_months(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 6)]
    extended = spark.createDataFrame(
        [("I", m, Decimal(n) if n < 3 else None, None if n < 3 else Decimal(9), "N" if n < 3 else "Y") for n, m in enumerate(months)],
        "mnemonic string, month date, source_price decimal(38,18), calc_price decimal(38,18), forecast_flag string")
    best = spark.createDataFrame([("M", "S", "I", months[3], "usd/mt", Decimal(6), "P"), ("M", "S", "I", months[4], "EUR/MT", Decimal(7), "P")],
                                 "material_nbr string, supplier string, mnemonic string, month date, proxy_uom string, "
                                 "price decimal(38,18), proxy_mnemonic string")
    slots = spark.createDataFrame([("M", "S", 1, "I", u, 3, 0) for u in (None, "USD/MT")],
                                  "material_nbr string, supplier string, slot int, mnemonic string, uom string, avg_months int, delay_months int")
    rows = proxies.same_unit_averages(slots, extended, best).collect()
    assert [(r.month.month, r.uom, r.avg_price) for r in sorted(rows, key=lambda r: r.month)] == [
        (3, "USD/MT", 1.0), (4, "USD/MT", 3.0)]
    plain = proxies.contract_input_averages(slots, extended, best).collect()
    assert [r.month.month for r in plain] == [3]


def test_same_unit_averages_are_compared_in_tasks_that_follow_the_slots(spark, monkeypatch):
    monkeypatch.setattr(proxies, "SLOTS_PER_TASK", 1)
    extended = spark.createDataFrame([], "mnemonic string, month date, source_price decimal(38,18), "
                                         "calc_price decimal(38,18), forecast_flag string")
    best = spark.createDataFrame([], "material_nbr string, supplier string, mnemonic string, month date, proxy_uom string, "
                                     "price decimal(38,18), proxy_mnemonic string")
    slots = spark.createDataFrame([(f"M{n}", "S", 1, "I", None, 3, 0) for n in range(30)],
                                  "material_nbr string, supplier string, slot int, mnemonic string, uom string, avg_months int, delay_months int")
    plan = proxies.same_unit_averages(slots, extended, best)._jdf.queryExecution().analyzed().toString().splitlines()
    assert plan[0].startswith("Deduplicate") or plan[0].startswith("Distinct")
    assert plan[1].lstrip("+- ").startswith("RepartitionByExpression [material_nbr") and plan[1].endswith(", 31")


def test_every_plain_average_has_its_counterpart(spark, root):
    key = ["material_nbr", "supplier", "slot", "mnemonic", "avg_months", "delay_months", "month", "avg_price", "provenance"]
    plain, same = jobs.contract_input_averages(spark, root), jobs.same_unit_input_averages(spark, root).persist()
    on = [plain[c].eqNullSafe(same[c]) for c in key]
    assert same.count() > 0 and plain.join(same, on, "left_anti").count() == 0
    same.unpersist()
