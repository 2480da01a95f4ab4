"""Index series jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricelink.operators import series
from pricelink.plans import index_series as jobs

from .compare import check_against_sql

CASES = [
    (jobs.prefer_source_prices, jobs.PREFER_SOURCE_PRICES_SQL),
    (jobs.latest_index_periods, jobs.LATEST_INDEX_PERIODS_SQL),
    (jobs.forecast_calendar, jobs.FORECAST_CALENDAR_SQL),
    (jobs.recent_observations, jobs.RECENT_OBSERVATIONS_SQL),
    (jobs.flat_forecast, jobs.FLAT_FORECAST_SQL),
    (jobs.expand_quarterly_prices, jobs.EXPAND_QUARTERLY_PRICES_SQL),
    (jobs.extend_index_series, jobs.EXTEND_INDEX_SERIES_SQL),
    (jobs.index_lagged_averages, jobs.INDEX_LAGGED_AVERAGES_SQL),
    (jobs.clean_base_prices, jobs.CLEAN_BASE_PRICES_SQL),
    (jobs.index_base_prices_by_month, jobs.INDEX_BASE_PRICES_BY_MONTH_SQL),
    (jobs.validate_index_prices, jobs.VALIDATE_INDEX_PRICES_SQL),
    (jobs.index_series_gaps, jobs.INDEX_SERIES_GAPS_SQL),
    (jobs.backtest_index_forecast, jobs.BACKTEST_INDEX_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    n = check_against_sql(job(spark, root), duck, sql)
    assert n > 0


PRICE_COLS = "mnemonic string, period string, price decimal(38,18), forecast_flag string, " \
             "source string, part string"


def _prices(spark, rows):
    return spark.createDataFrame(
        [(m, p, None if v is None else Decimal(str(v)), f, s, s) for m, p, v, f, s in rows],
        PRICE_COLS)


def test_manual_loses_even_to_null_price(spark):
    df = _prices(spark, [("A", "2020-01", 5, "N", "Manual-1"), ("A", "2020-01", None, "N", "FEED-B"),
                         ("A", "2020-01", 7, "N", "FEED-B"), ("A", "2020-01", 7, "N", "FEED-B")])
    rows = series.prefer_source(df).collect()
    assert len(rows) == 1 and rows[0]["source"] == "FEED-B" and rows[0]["price"] == Decimal(7)


def test_quarter_spread_monthly_wins(spark):
    df = _prices(spark, [("Q", "2020-Q1", 50, "N", "F"), ("Q", "2020-02", 60, "N", "F"),
                         ("Q", "2020-Annual", 1, "N", "F")])
    got = {r["month"]: (float(r["price"]), r["from_quarter"])
           for r in series.expand_quarters(series.prefer_source(df)).collect()}
    assert got == {dt.date(2020, 1, 1): (50.0, True), dt.date(2020, 2, 1): (60.0, False),
                   dt.date(2020, 3, 1): (50.0, True)}


def test_flat_forecast_mean_of_recent(spark):
    df = _prices(spark, [("S", "2020-01", 10, "N", "F"), ("S", "2020-02", 20, "N", "F"),
                         ("S", "2020-03", 30, "Y", "F"), ("S", "2020-04", 60, "Y", "F")])
    ext = series.extend_series(df, dt.date(2020, 4, 17), 3)
    calc = {r["month"]: r["calc_price"] for r in ext.collect() if r["calculated"]}
    assert calc == {dt.date(2020, 5, 1): 30.0, dt.date(2020, 6, 1): 30.0, dt.date(2020, 7, 1): 30.0}


def test_series_ending_at_horizon_has_no_calendar(spark):
    df = _prices(spark, [("E", "2020-07", 1, "Y", "F")])
    latest = series.latest_period(series.prefer_source(df), dt.date(2020, 4, 17), 3)
    assert latest.count() == 0


def test_quarantine_round_trip(spark, root):
    import tempfile
    path = tempfile.mkdtemp(prefix="quarantine-") + "/index_prices"
    stored = jobs.quarantine_index_prices(spark, root, path)
    assert stored.count() == jobs.validate_index_prices(spark, root).count() > 0


def test_repeated_rows_come_back_in_blocks(spark):
    rows = [("A", "2020-01", 1, "N", "F")] * 7 + [("A", "2020-01", None, "N", "F"),
                                                   ("B", "2020-13", 2, "x", "F")]
    out = series.validate_prices(_prices(spark, rows), block=3).collect()
    assert len(out) == 9
    assert sum(1 for r in out if r["issues"] == ["conflicting_price", "repeated_row"]) == 7
    assert {tuple(r["issues"]) for r in out if r["mnemonic"] == "B"} == {("bad_flag", "bad_period")}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_extended_series_laws(spark, scale):
    from pyspark.sql import functions as F

    from .conftest import data_root
    ext = jobs.extend_index_series(spark, data_root(scale))
    assert ext.filter(F.col("source_price").isNotNull() & F.col("calc_price").isNotNull()).count() == 0
    assert ext.filter(F.col("calc_price").isNotNull() & (F.col("month") > F.lit(dt.date(2027, 2, 1)))).count() == 0
    assert ext.filter(F.col("calculated") != F.col("calc_price").isNotNull()).count() == 0


def test_preference_ignores_row_order(spark, root):
    from pyspark.sql import functions as F

    from pricelink.sources.tables import read_table
    prices = read_table(spark, root, "index_prices")
    shuffled = prices.orderBy(F.rand(7)).repartition(13)
    a = sorted(tuple(r) for r in series.prefer_source(prices).collect())
    b = sorted(tuple(r) for r in series.prefer_source(shuffled).collect())
    assert a == b


def test_gap_spans_quarters_and_keeps_unpriced_months(spark):
    df = _prices(spark, [("G", "2020-01", 1, "N", "F"), ("G", "2020-Q2", 2, "N", "F"),
                         ("H", "2020-01", 1, "N", "F"), ("H", "2020-02", None, "N", "F"), ("H", "2020-04", 1, "Y", "F"),
                         ("I", "2020-01", None, "N", "F")])
    got = series.series_gaps(series.expand_quarters(series.prefer_source(df))).collect()
    assert sorted(tuple(r) for r in got) == [
        ("G", dt.date(2020, 2, 1)), ("G", dt.date(2020, 3, 1)), ("H", dt.date(2020, 3, 1))]


def test_backtest_uses_only_prices_known_at_the_lead(spark):
    df = _prices(spark, [("S", f"2020-0{m}", v, "N", "F") for m, v in enumerate([10, 20, 60, 50], 1)])
    got = {r["lead"]: r for r in series.backtest_flat_forecast(series.prefer_source(df)).collect()}
    # Forecasts at lead 3: April from January's 10. At lead 2: March 10, April 15.
    assert (got[3]["n_months"], got[3]["mean_error"], got[3]["rel_error"]) == (1, -40.0, 0.8)
    assert (got[2]["n_months"], got[2]["mean_error"]) == (2, -42.5)
    assert got[1]["n_months"] == 3
