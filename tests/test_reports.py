"""Changes between published reports: against SQL, and each status on made-up rows."""

from __future__ import annotations

import datetime as dt

from pricelink.operators import reports
from pricelink.plans import reports as jobs

from .compare import check_against_sql


def test_matches_sql(spark, root, duck):
    assert check_against_sql(jobs.report_changes(spark, root), duck, jobs.REPORT_CHANGES_SQL) > 0


def test_statuses(spark):
    # Made-up reports of three runs; the rows of one contract month that disagree give no price.
    a, b, c = (dt.date(2026, m, 1) for m in (1, 2, 4))
    rows = [(a, "same", 1.0), (b, "same", 1.0), (b, "same", 1.0), (a, "gone", 2.0), (b, "new", 3.0),
            (a, "moved", 4.0), (b, "moved", 5.5), (a, "split", 6.0), (b, "split", 6.0), (b, "split", 7.0),
            (a, "nan", float("nan")), (b, "nan", 8.0), (c, "new", None)]
    df = spark.createDataFrame([(d, m, "S", "2026-01", p) for d, m, p in rows],
                               "run_date date, material_nbr string, supplier string, period string, "
                               "material_price_usd_mt double")
    got = {(r["run_date"], r["material_nbr"]): (r["status"], r["change"]) for r in reports.price_changes(df).collect()}
    assert {m: v for (d, m), v in got.items() if d == b} == {
        "same": ("unchanged", 0.0), "gone": ("removed", None), "new": ("added", None), "moved": ("changed", 1.5),
        "split": ("unpriced", None), "nan": ("unpriced", None)}
    assert got[c, "new"] == ("unpriced", None) and got[c, "moved"] == ("removed", None)


def test_accuracy_matches_sql(spark, root, duck):
    assert check_against_sql(jobs.published_forecast_accuracy(spark, root), duck, jobs.PUBLISHED_FORECAST_ACCURACY_SQL) > 0


def test_accuracy_of_a_forecast(spark):
    # Made-up prices: a forecast counts against the latest later actual only.
    runs = [dt.date(2026, m, 15) for m in (1, 2, 3, 4)]
    rows = [(runs[0], "2026-03", 110.0, "Y"), (runs[0], "2026-03", 110.0, None), (runs[1], "2026-03", 90.0, "N"),
            (runs[2], "2026-03", 100.0, "N"), (runs[3], "2026-03", 50.0, "Y"), (runs[0], "odd", 1.0, "Y"), (runs[1], "odd", 0.0, "N")]
    df = spark.createDataFrame([(d, "M", "S", *r) for d, *r in rows],
                               "run_date date, material_nbr string, supplier string, period string, "
                               "material_price_usd_mt double, forecast_flag string")
    got = {tuple(r)[0:1] + tuple(r)[3:] for r in reports.forecast_accuracy(df).collect()}
    assert got == {(runs[0], "2026-03", 2, runs[2], 110.0, 100.0, 10.0, 0.1), (runs[0], "odd", None, runs[1], 1.0, 0.0, 1.0, None)}


def test_restated_prices(spark):
    # Made-up reports; the index months 2026-01 and 2026-02 were revised on 20 May.
    run, late = dt.date(2026, 5, 15), dt.date(2026, 6, 15)
    two, one = "2026-01-01 : 2026-02-28 (2/1)", "2026-02-01 : 2026-02-28 (1/0)"
    none = "2026-03-01 : 2026-03-31 (1/0)"
    rows = [(run, "monthly", "2026-03", "N", two), (run, "monthly", "2026-03", "N", one), (run, "monthly", "2026-03", "N", two),
            (run, "none", "2026-03", "N", none), (late, "monthly", "2026-03", "N", two),
            (run, "held", "2026-04", "Y", one), (run, "held", "2026-05", "Y", none), (run, "held", "2026-07", "Y", none),
            (run, "held", "soon", "Y", two), (run, "free", "soon", "N", two), (run, "shape", "2026-04", "N", "2026-01 : 2026-02 (2/1)"),
            (run, "turned", "2026-04", None, "2026-02-01 : 2026-01-31 (2/1)"), (run, "empty", "2026-04", "N", None)]
    df = spark.createDataFrame([(d, m, None, p, "I", q, r) for d, m, p, q, r in rows],
                               "run_date date, material_nbr string, supplier string, period string, mnemonic string, "
                               "quarterly string, index_range string")
    revised = spark.createDataFrame([("I", "2026-01", dt.date(2026, 5, 20)), ("I", "2026-02", dt.date(2026, 5, 20)),
                                     ("I", "2026-02", dt.date(2026, 5, 1)), ("J", "2026-03", dt.date(2026, 5, 20))],
                                    "mnemonic string, period string, revised_on date")
    got = {(r.run_date, r.material_nbr, r.period): r.n_revised for r in reports.restated_prices(df, revised).collect()}
    assert got == {(run, "monthly", "2026-03"): 2, (run, "held", "2026-04"): 1, (run, "held", "2026-05"): 1, (run, "free", "soon"): 2}
