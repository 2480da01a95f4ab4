"""Jobs over the published price reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelink.operators import reports
from pricelink.sources.pages import price_revisions
from pricelink.sources.tables import read_table


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price movements of every contract month between consecutive report runs."""
    return reports.price_changes(read_table(spark, root, "published_reports"))


def published_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far each published forecast was from the actual price published later."""
    return reports.forecast_accuracy(read_table(spark, root, "published_reports"))


def restated_report_prices(spark: SparkSession, root: str) -> DataFrame:
    """Published prices whose index prices were revised after the report ran."""
    return reports.restated_prices(read_table(spark, root, "published_reports"),
                                   price_revisions(read_table(spark, root, "index_pages")))


REPORT_CHANGES_SQL = """
WITH runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
              FROM (SELECT DISTINCT run_date FROM published_reports)),
prices AS (
  SELECT run_date, material_nbr, supplier, period,
         CASE WHEN min(material_price_usd_mt) FILTER (WHERE isfinite(material_price_usd_mt))
                 = max(material_price_usd_mt) FILTER (WHERE isfinite(material_price_usd_mt))
              THEN min(material_price_usd_mt) FILTER (WHERE isfinite(material_price_usd_mt)) END AS price
  FROM published_reports GROUP BY ALL),
new AS (SELECT r.run_date, r.previous_run_date, p.material_nbr, p.supplier, p.period, p.price, true AS found
        FROM prices p JOIN runs r ON p.run_date = r.run_date WHERE r.previous_run_date IS NOT NULL),
old AS (SELECT r.run_date, r.previous_run_date, p.material_nbr, p.supplier, p.period, p.price, true AS found
        FROM prices p JOIN runs r ON p.run_date = r.previous_run_date)
SELECT run_date, previous_run_date, material_nbr, supplier, period, old.price AS old_price, new.price AS new_price,
       new.price - old.price AS change,
       CASE WHEN old.found IS NULL THEN 'added' WHEN new.found IS NULL THEN 'removed'
            WHEN new.price - old.price IS NULL THEN 'unpriced' WHEN new.price = old.price THEN 'unchanged'
            ELSE 'changed' END AS status
FROM new FULL JOIN old USING (run_date, previous_run_date, material_nbr, supplier, period)
"""

PUBLISHED_FORECAST_ACCURACY_SQL = """
WITH prices AS (
  SELECT run_date, material_nbr, supplier, period, coalesce(bool_or(forecast_flag = 'Y'), false) AS is_forecast,
         min(material_price_usd_mt) FILTER (WHERE isfinite(material_price_usd_mt)) AS price
  FROM published_reports GROUP BY ALL
  HAVING price = max(material_price_usd_mt) FILTER (WHERE isfinite(material_price_usd_mt))),
actuals AS (
  SELECT material_nbr, supplier, period, max(run_date) AS actual_run_date, arg_max(price, run_date) AS actual
  FROM prices WHERE NOT is_forecast GROUP BY ALL)
SELECT run_date, f.material_nbr, f.supplier, f.period,
       CASE WHEN regexp_full_match(f.period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(f.period[1:4] AS INT) * 12 + CAST(f.period[6:7] AS INT) - year(run_date) * 12 - month(run_date) END AS lead,
       actual_run_date, price AS forecast, actual, price - actual AS error,
       CASE WHEN actual <> 0 THEN (price - actual) / abs(actual) END AS rel_error
FROM prices f JOIN actuals a ON f.material_nbr = a.material_nbr AND f.period = a.period
                            AND f.supplier IS NOT DISTINCT FROM a.supplier
WHERE is_forecast AND run_date < actual_run_date
"""
