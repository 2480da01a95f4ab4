"""Jobs over the index price table: cleaning, extension and lagged averages.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables (as views under their own names); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelink.operators import averaging, base_prices as bp, series
from pricelink.session import run_folder
from pricelink.sources.sinks import write_quarantine
from pricelink.sources.tables import read_table

# Run date and horizon of the standard monthly forecast run.
RUN_DATE = dt.date(2026, 11, 15)
HORIZON = 3
# Window (length, delay) settings of the published index averages.
INDEX_WINDOWS = [(3, 1), (2, 0), (1, 0)]


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_prices")


def prefer_source_prices(spark: SparkSession, root: str) -> DataFrame:
    """One price row per index and label, feed sources before manual overrides."""
    return series.prefer_source(_prices(spark, root))


def validate_index_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw index price rows that break a rule, with all the rules they break."""
    return series.validate_prices(_prices(spark, root))


def expand_quarterly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly prices spread over their months; a monthly price wins."""
    return series.expand_quarters(series.prefer_source(_prices(spark, root)))


def latest_index_periods(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                         horizon: int = HORIZON) -> DataFrame:
    """Latest priced month of each index ending before the horizon month."""
    return series.latest_period(series.prefer_source(_prices(spark, root)), as_of, horizon)


def forecast_calendar(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                      horizon: int = HORIZON) -> DataFrame:
    """Months to forecast for every index that ends early."""
    preferred = series.prefer_source(_prices(spark, root))
    return series.forecast_calendar(series.latest_period(preferred, as_of, horizon), as_of, horizon)


def recent_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each index's three most recent observations, actuals first."""
    return series.recent_observations(series.prefer_source(_prices(spark, root)))


def flat_forecast(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                  horizon: int = HORIZON) -> DataFrame:
    """The calculated flat forecast of every forecast month."""
    preferred = series.prefer_source(_prices(spark, root))
    calendar = series.forecast_calendar(series.latest_period(preferred, as_of, horizon),
                                        as_of, horizon)
    return series.flat_forecast(calendar, series.recent_observations(preferred))


def extend_index_series(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                        horizon: int = HORIZON) -> DataFrame:
    """Monthly index series extended to the horizon."""
    return series.extend_series(_prices(spark, root), as_of, horizon)


def index_lagged_averages(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                          horizon: int = HORIZON,
                          windows: list[tuple[int, int]] | None = None) -> DataFrame:
    """Complete lagged averages of every extended series, per window setting."""
    extended = series.extend_series(_prices(spark, root), as_of, horizon)
    return averaging.index_lagged_averages(extended, windows or INDEX_WINDOWS)


def clean_base_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed, half-open base price validity intervals."""
    return bp.clean_base_prices(read_table(spark, root, "base_prices"))


def index_base_prices_by_month(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                               horizon: int = HORIZON) -> DataFrame:
    """The index base price in force in each month of each extended series."""
    extended = series.extend_series(_prices(spark, root), as_of, horizon)
    clean = bp.clean_base_prices(read_table(spark, root, "base_prices"))
    return bp.index_base_price_by_month(extended.select("mnemonic", "month"), clean)


def index_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside each series, thinly traded indexes included."""
    thin = read_table(spark, root, "thin_index_prices")
    return series.series_gaps(series.expand_quarters(series.prefer_source(_prices(spark, root).unionByName(thin))))


def backtest_index_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the flat forecast over the whole price history, one to three months ahead."""
    return series.backtest_flat_forecast(series.prefer_source(_prices(spark, root)))


# --- the same results in SQL ------------------------------------------------

VALID_LABEL_SQL = (
    "(length({c}) = 7 AND (regexp_matches({c}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') "
    "OR regexp_matches({c}, '^[0-9]{{4}}-Q[1-4]$')))")

PREFER_SOURCE_PRICES_SQL = """
SELECT mnemonic, period, price, forecast_flag, source FROM (
  SELECT *, row_number() OVER (PARTITION BY mnemonic, period ORDER BY
      coalesce(starts_with(source, 'Manual'), false), source, price NULLS LAST, forecast_flag) AS rn
  FROM index_prices) WHERE rn = 1
"""

_PREFERRED_CTE = f"""
preferred AS ({PREFER_SOURCE_PRICES_SQL}),
dated AS (
  SELECT *, CASE WHEN substr(period, 6, 1) = 'Q'
      THEN make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 7, 1) AS INT) * 3, 1)
      ELSE make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 6, 2) AS INT), 1) END AS month,
    substr(period, 6, 1) = 'Q' AS is_quarter
  FROM preferred WHERE price IS NOT NULL AND {VALID_LABEL_SQL.format(c='period')})
"""

LATEST_INDEX_PERIODS_SQL = f"""
WITH {_PREFERRED_CTE}
SELECT mnemonic, max(month) AS latest_month FROM dated GROUP BY mnemonic
HAVING max(month) < DATE '2027-02-01'
"""

FORECAST_CALENDAR_SQL = f"""
WITH {_PREFERRED_CTE},
latest AS (SELECT mnemonic, max(month) AS latest_month FROM dated GROUP BY mnemonic
           HAVING max(month) < DATE '2027-02-01')
SELECT mnemonic, CAST(m AS DATE) AS month FROM latest,
  unnest(generate_series(latest_month + INTERVAL 1 MONTH, DATE '2027-02-01', INTERVAL 1 MONTH)) AS t(m)
"""

RECENT_OBSERVATIONS_SQL = f"""
WITH {_PREFERRED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY mnemonic ORDER BY
    coalesce(forecast_flag <> 'N', true), month DESC, is_quarter) AS rank FROM dated)
SELECT mnemonic, CAST(rank AS INT) AS rank, period, month, price, forecast_flag, source
FROM ranked WHERE rank <= 3
"""

FLAT_FORECAST_SQL = f"""
WITH {_PREFERRED_CTE},
latest AS (SELECT mnemonic, max(month) AS latest_month FROM dated GROUP BY mnemonic
           HAVING max(month) < DATE '2027-02-01'),
calendar AS (SELECT mnemonic, CAST(m AS DATE) AS month FROM latest,
  unnest(generate_series(latest_month + INTERVAL 1 MONTH, DATE '2027-02-01', INTERVAL 1 MONTH)) AS t(m)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mnemonic ORDER BY
    coalesce(forecast_flag <> 'N', true), month DESC, is_quarter) AS rank FROM dated),
basis AS (SELECT mnemonic, CAST(sum(price) AS DOUBLE) / count(price) AS calc_price, max(source) AS source
          FROM ranked WHERE rank <= 3 GROUP BY mnemonic)
SELECT c.mnemonic, c.month, b.calc_price, 'Y' AS forecast_flag, b.source
FROM calendar c JOIN basis b USING (mnemonic)
"""

EXPAND_QUARTERLY_PRICES_SQL = f"""
WITH preferred AS ({PREFER_SOURCE_PRICES_SQL}),
spread AS (
  SELECT mnemonic, make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 6, 2) AS INT), 1) AS month,
         price, forecast_flag, source, false AS from_quarter
  FROM preferred WHERE length(period) = 7 AND regexp_matches(period, '^[0-9]{{4}}-(0[1-9]|1[0-2])$')
  UNION ALL
  SELECT mnemonic, make_date(CAST(substr(period, 1, 4) AS INT), (CAST(substr(period, 7, 1) AS INT) - 1) * 3 + k, 1),
         price, forecast_flag, source, true
  FROM preferred, (SELECT unnest([1, 2, 3]) AS k)
  WHERE length(period) = 7 AND regexp_matches(period, '^[0-9]{{4}}-Q[1-4]$'))
SELECT mnemonic, month, price, forecast_flag, source, from_quarter FROM (
  SELECT *, row_number() OVER (PARTITION BY mnemonic, month ORDER BY from_quarter) AS rn FROM spread)
WHERE rn = 1
"""

INDEX_SERIES_GAPS_SQL = f"""
WITH all_prices AS (SELECT * FROM index_prices UNION ALL BY NAME SELECT * FROM thin_index_prices),
expanded AS ({EXPAND_QUARTERLY_PRICES_SQL.replace("FROM index_prices", "FROM all_prices")}),
spans AS (SELECT mnemonic, min(month) AS first, max(month) AS last FROM expanded
          WHERE price IS NOT NULL GROUP BY mnemonic)
SELECT mnemonic, CAST(m AS DATE) AS month
FROM spans, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS t(m)
WHERE NOT EXISTS (SELECT 1 FROM expanded e WHERE e.mnemonic = spans.mnemonic AND e.month = CAST(m AS DATE))
"""

BACKTEST_INDEX_FORECAST_SQL = f"""
WITH {_PREFERRED_CTE},
targets AS (SELECT mnemonic, month AS target, price AS actual, lead
            FROM ({EXPAND_QUARTERLY_PRICES_SQL}), (SELECT unnest([1, 2, 3]) AS lead)
            WHERE forecast_flag = 'N' AND price IS NOT NULL),
basis AS (SELECT t.*, d.price, row_number() OVER (PARTITION BY t.mnemonic, t.target, t.lead
                                                  ORDER BY d.month DESC, d.is_quarter) AS rank
          FROM targets t JOIN dated d ON d.mnemonic = t.mnemonic AND d.forecast_flag = 'N'
            AND d.month <= t.target - to_months(CAST(t.lead AS INT))),
errors AS (SELECT mnemonic, lead, target, CAST(any_value(actual) AS DOUBLE) AS actual,
                  CAST(sum(price) AS DOUBLE) / count(*) - CAST(any_value(actual) AS DOUBLE) AS error
           FROM basis WHERE rank <= 3 GROUP BY mnemonic, lead, target)
SELECT mnemonic, lead, count(*) AS n_months, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       sum(abs(error)) / nullif(sum(abs(actual)), 0) AS rel_error
FROM errors GROUP BY mnemonic, lead
"""

EXTEND_INDEX_SERIES_SQL = f"""
WITH expanded AS ({EXPAND_QUARTERLY_PRICES_SQL}),
forecast AS ({FLAT_FORECAST_SQL})
SELECT coalesce(e.mnemonic, f.mnemonic) AS mnemonic, coalesce(e.month, f.month) AS month,
       e.price AS source_price, f.calc_price,
       CASE WHEN e.mnemonic IS NOT NULL THEN e.forecast_flag ELSE f.forecast_flag END AS forecast_flag,
       CASE WHEN e.mnemonic IS NOT NULL THEN e.source ELSE f.source END AS source,
       f.mnemonic IS NOT NULL AS calculated
FROM expanded e FULL OUTER JOIN forecast f ON e.mnemonic = f.mnemonic AND e.month = f.month
"""

INDEX_LAGGED_AVERAGES_SQL = f"""
WITH ext AS ({EXTEND_INDEX_SERIES_SQL}),
cfg AS (SELECT * FROM (VALUES (3, 1), (2, 0), (1, 0)) AS c(avg_months, delay_months)),
win AS (
  SELECT t.mnemonic, t.month, c.avg_months, c.delay_months,
         count(w.month) AS n_rows,
         sum(coalesce(w.source_price, CAST(w.calc_price AS DECIMAL(38,18)))) AS total,
         count(coalesce(w.source_price, CAST(w.calc_price AS DECIMAL(38,18)))) AS n_priced,
         min(w.month) AS first_month, max(w.month) AS last_month,
         CASE WHEN count(w.month) = 0 THEN NULL
              WHEN bool_or(w.forecast_flag = 'Y') THEN 'Y' ELSE 'N' END AS forecast_flag
  FROM ext t CROSS JOIN cfg c
  LEFT JOIN ext w ON w.mnemonic = t.mnemonic
    AND w.month > t.month - to_months(c.avg_months + c.delay_months)
    AND w.month <= t.month - to_months(c.delay_months)
  GROUP BY ALL)
SELECT mnemonic, month, CAST(avg_months AS INT) AS avg_months, CAST(delay_months AS INT) AS delay_months,
       CASE WHEN n_priced = 0 THEN NULL ELSE CAST(total AS DOUBLE) / n_priced END AS avg_price,
       CAST(greatest(n_rows, 1) AS INT) AS n_months, first_month, last_month, forecast_flag,
       strftime(first_month, '%Y-%m-%d') || ' : ' || strftime(last_day(last_month), '%Y-%m-%d')
         || ' (' || avg_months || '/' || delay_months || ')' AS range_label
FROM win WHERE greatest(n_rows, 1) = avg_months
"""

CLEAN_BASE_PRICES_SQL = """
WITH t AS (
  SELECT nullif(item, 'NaN') AS item, nullif(supplier, 'NaN') AS supplier,
         nullif(effective_date, 'NaN') AS e, nullif(expires_date, 'NaN') AS x,
         CASE WHEN lower(CAST(base_price AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE CAST(base_price AS DOUBLE) END AS base_price,
         nullif(base_price_uom, 'NaN') AS base_price_uom,
         CASE WHEN lower(CAST(price_q0 AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE CAST(price_q0 AS DOUBLE) END AS price_q0
  FROM base_prices)
SELECT DISTINCT item, supplier,
       coalesce(CAST(try_strptime(substr(e, 1, 10), '%Y-%m-%d') AS DATE), DATE '1900-01-01') AS effective,
       coalesce(CAST(try_strptime(substr(x, 1, 10), '%Y-%m-%d') AS DATE), DATE '2999-01-01') AS expires,
       base_price, base_price_uom, price_q0, supplier IS NULL AS is_index
FROM t
WHERE item IS NOT NULL
  AND (e IS NULL OR try_strptime(substr(e, 1, 10), '%Y-%m-%d') IS NOT NULL)
  AND (x IS NULL OR try_strptime(substr(x, 1, 10), '%Y-%m-%d') IS NOT NULL)
"""

INDEX_BASE_PRICES_BY_MONTH_SQL = f"""
WITH ext AS ({EXTEND_INDEX_SERIES_SQL}),
clean AS ({CLEAN_BASE_PRICES_SQL}),
cand AS (
  SELECT e.mnemonic, e.month, c.base_price, c.base_price_uom,
         row_number() OVER (PARTITION BY e.mnemonic, e.month ORDER BY c.effective DESC NULLS LAST,
           c.base_price DESC NULLS LAST, c.base_price_uom ASC NULLS LAST) AS rn
  FROM ext e LEFT JOIN clean c ON c.is_index AND c.item = e.mnemonic
    AND c.effective <= e.month AND e.month < c.expires)
SELECT mnemonic, month, base_price, base_price_uom FROM cand WHERE rn = 1
"""

VALIDATE_INDEX_PRICES_SQL = f"""
WITH flagged AS (
  SELECT *,
    count(*) OVER (PARTITION BY mnemonic, period, source, price, forecast_flag, part) AS repeats,
    coalesce(min(price) OVER w <> max(price) OVER w, false)
      OR (count(price) OVER w > 0 AND count(price) OVER w < count(*) OVER w) AS conflict
  FROM index_prices
  WINDOW w AS (PARTITION BY mnemonic, period, source)),
issues AS (
  SELECT mnemonic, period, price, forecast_flag, source, list_sort(list_filter([
    CASE WHEN forecast_flag IS NULL OR forecast_flag NOT IN ('Y', 'N') THEN 'bad_flag' END,
    CASE WHEN NOT coalesce({VALID_LABEL_SQL.format(c='period')}, false) THEN 'bad_period' END,
    CASE WHEN conflict THEN 'conflicting_price' END,
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN part IS DISTINCT FROM source THEN 'part_mismatch' END,
    CASE WHEN repeats > 1 THEN 'repeated_row' END], lambda x: x IS NOT NULL)) AS issues
  FROM flagged)
SELECT * FROM issues WHERE len(issues) > 0
"""


def quarantine_index_prices(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the rule-breaking price rows to a quarantine table; returns the table.

    Without a ``path`` the table goes to a new folder under the shared work folder.
    """
    path = path or run_folder(spark, "quarantined_index_prices")
    write_quarantine(validate_index_prices(spark, root), path)
    return spark.read.parquet(path)
