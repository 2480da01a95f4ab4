"""Jobs over the contract configuration and the FX and unit lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.operators import base_prices as bp
from pricelink.operators import contracts, issues, lookups, proxies, series
from pricelink.plans.index_series import (
    CLEAN_BASE_PRICES_SQL, EXTEND_INDEX_SERIES_SQL, FORECAST_CALENDAR_SQL, HORIZON,
    PREFER_SOURCE_PRICES_SQL, RUN_DATE, VALID_LABEL_SQL)
from pricelink.sources.tables import read_table


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_input_slots(read_table(spark, root, "formulas"))


def clean_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly FX lookup with conflicting periods flagged."""
    return lookups.clean_fx_rates(read_table(spark, root, "fx_rates"))


def extend_fx_rates(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE, horizon: int = HORIZON) -> DataFrame:
    """Every currency's monthly rates without holes, up to the forecast horizon."""
    return lookups.extend_rates(lookups.clean_fx_rates(read_table(spark, root, "fx_rates")), as_of, horizon)


def clean_uom_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Unit-to-tonne lookup with conflicting units flagged."""
    return lookups.clean_uom_ratios(read_table(spark, root, "uom_ratios"))


def pivot_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-currency FX matrix as one map per month."""
    return lookups.pivot_fx_rates(lookups.clean_fx_rates(read_table(spark, root, "fx_rates")))


def split_uom_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every unit label of the configuration split into currency and unit."""
    labels = contracts.uom_labels(read_table(spark, root, "formulas"),
                                  read_table(spark, root, "proxies"),
                                  read_table(spark, root, "base_prices"))
    return lookups.split_labels(labels, read_table(spark, root, "uom_ratios")).select(
        "label", "n_parts", "currency", "unit", "takes_part")


def contract_input_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per used input slot with index, unit, window length and delay."""
    return _slots(spark, root)


def proxy_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per substitute index with unit and priority."""
    return contracts.proxy_slots(read_table(spark, root, "proxies"))


def unpriced_contract_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose index has no usable source price at all."""
    preferred = series.prefer_source(read_table(spark, root, "index_prices"))
    return contracts.unpriced_inputs(_slots(spark, root), preferred)


def missing_uom_issues(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose unit has no usable conversion to tonnes."""
    uom = read_table(spark, root, "uom_ratios")
    return issues.missing_uom(_slots(spark, root), uom, lookups.clean_uom_ratios(uom))


def missing_fx_issues(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                      horizon: int = HORIZON) -> DataFrame:
    """Slot months whose currency has no usable FX rate."""
    extended = series.extend_series(read_table(spark, root, "index_prices"), as_of, horizon)
    return issues.missing_fx(_slots(spark, root), read_table(spark, root, "uom_ratios"),
                             lookups.clean_fx_rates(read_table(spark, root, "fx_rates")),
                             extended)


def best_proxy_prices(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                      horizon: int = HORIZON) -> DataFrame:
    """The highest-priority proxy price per contract input and forecast month."""
    preferred = series.prefer_source(read_table(spark, root, "index_prices"))
    calendar = series.forecast_calendar(series.latest_period(preferred, as_of, horizon),
                                        as_of, horizon)
    return proxies.best_proxy_prices(
        contracts.proxy_slots(read_table(spark, root, "proxies")), calendar, preferred)


def proxy_coverage(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                   horizon: int = HORIZON) -> DataFrame:
    """Whether a proxy can price each contract input in each forecast month."""
    preferred = series.prefer_source(read_table(spark, root, "index_prices"))
    calendar = series.forecast_calendar(series.latest_period(preferred, as_of, horizon),
                                        as_of, horizon)
    configured = contracts.proxy_slots(read_table(spark, root, "proxies"))
    return proxies.coverage(_slots(spark, root), configured, calendar,
                            proxies.best_proxy_prices(configured, calendar, preferred))


def contract_input_averages(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                            horizon: int = HORIZON) -> DataFrame:
    """Complete lagged averages of every contract input, proxies filling gaps."""
    extended, best = index_inputs(read_table(spark, root, "index_prices"), read_table(spark, root, "proxies"),
                                  as_of, horizon)
    return proxies.contract_input_averages(_slots(spark, root), extended, best)


def same_unit_input_averages(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                             horizon: int = HORIZON) -> DataFrame:
    """Contract input averages over windows that mix own and proxy months in the same unit."""
    extended, best = index_inputs(read_table(spark, root, "index_prices"), read_table(spark, root, "proxies"),
                                  as_of, horizon)
    return proxies.same_unit_averages(_slots(spark, root), extended, best)


def index_inputs(prices: DataFrame, substitutes: DataFrame, as_of: dt.date = RUN_DATE,
                 horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """The extended index series and the best proxy prices."""
    preferred = series.prefer_source(prices)
    calendar = series.forecast_calendar(series.latest_period(preferred, as_of, horizon), as_of, horizon)
    forecast = series.flat_forecast(calendar, series.recent_observations(preferred))
    extended = series.splice_forecast(series.expand_quarters(preferred), forecast)
    best = proxies.best_proxy_prices(contracts.proxy_slots(substitutes), calendar, preferred)
    return extended, best


def material_base_prices_by_month(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                                  horizon: int = HORIZON) -> DataFrame:
    """Each contract month's own material base price for its supplier."""
    extended = series.extend_series(read_table(spark, root, "index_prices"), as_of, horizon)
    first = (_slots(spark, root).filter((F.col("slot") == 1) & F.col("supplier").isNotNull())
             .select("material_nbr", "supplier", "mnemonic").distinct())
    months = first.join(extended.select("mnemonic", "month"), "mnemonic").select(
        "material_nbr", "supplier", "month").distinct()
    clean = bp.clean_base_prices(read_table(spark, root, "base_prices"))
    return bp.material_base_price_by_month(months, clean)


# --- the same results in SQL ------------------------------------------------

CLEAN_FX_RATES_SQL = """
SELECT period, upper(trim(target_currency)) AS currency,
       CASE WHEN min(CAST(rate AS DOUBLE)) = max(CAST(rate AS DOUBLE)) THEN min(CAST(rate AS DOUBLE)) END AS rate,
       count(*) AS n_rows, min(CAST(rate AS DOUBLE)) <> max(CAST(rate AS DOUBLE)) AS conflict
FROM fx_rates
WHERE period IS NOT NULL AND target_currency IS NOT NULL AND rate IS NOT NULL
  AND lower(CAST(rate AS VARCHAR)) NOT LIKE '%nan%'
GROUP BY 1, 2
"""

EXTEND_FX_RATES_SQL = f"""
WITH known AS (
  SELECT currency, CAST(period || '-01' AS DATE) AS month, rate FROM ({CLEAN_FX_RATES_SQL})
  WHERE NOT conflict AND regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')),
months AS (
  SELECT currency, CAST(unnest(generate_series(
           min(month), greatest(max(month), DATE '{RUN_DATE:%Y-%m-01}' + INTERVAL {HORIZON} MONTH), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM known GROUP BY currency)
SELECT m.currency, m.month, k.rate, k.month AS rate_month
FROM months m ASOF JOIN known k ON m.currency = k.currency AND m.month >= k.month
"""

CLEAN_UOM_RATIOS_SQL = """
SELECT upper(trim(uom)) AS unit,
       CASE WHEN min(CAST(ratio AS DOUBLE)) = max(CAST(ratio AS DOUBLE)) THEN min(CAST(ratio AS DOUBLE)) END AS ratio,
       count(*) AS n_rows, min(CAST(ratio AS DOUBLE)) <> max(CAST(ratio AS DOUBLE)) AS conflict
FROM uom_ratios
WHERE upper(trim(target_uom)) = 'MT' AND uom IS NOT NULL AND ratio IS NOT NULL
GROUP BY 1
"""

PIVOT_FX_RATES_SQL = f"""
SELECT period, coalesce(map_from_entries(list(struct_pack(k := currency, v := rate))
                        FILTER (WHERE NOT conflict)), MAP {{}}) AS rates,
       CAST(count(*) FILTER (WHERE NOT conflict) AS INT) AS n_currencies
FROM ({CLEAN_FX_RATES_SQL}) GROUP BY period
"""


def _split_sql(labels_sql: str) -> str:
    return f"""
WITH labels AS ({labels_sql}),
known AS (SELECT DISTINCT upper(uom) AS unit FROM uom_ratios
          WHERE upper(target_uom) = 'MT' AND ratio IS NOT NULL AND uom IS NOT NULL),
p AS (SELECT label, string_split(upper(label), '/') AS parts FROM labels),
q AS (SELECT label, parts, len(parts) AS n,
             (len(parts) = 1 AND parts[1] IN (SELECT unit FROM known)) AS is_unit FROM p)
SELECT label, CAST(n AS INT) AS n_parts,
       CASE WHEN n = 2 THEN nullif(parts[1], '') WHEN n = 1 AND NOT is_unit THEN nullif(parts[1], '') END
         AS currency,
       CASE WHEN n = 2 THEN (CASE WHEN parts[2] = 'MMBTU' THEN 'MT' ELSE nullif(parts[2], '') END)
            WHEN n = 1 AND is_unit THEN (CASE WHEN parts[1] = 'MMBTU' THEN 'MT' ELSE nullif(parts[1], '') END)
       END AS unit,
       n <= 2 AS takes_part
FROM q
"""


_UOM_COLUMNS = ", ".join([f"input{n}_uom" for n in range(1, 6)]
                         + [f"constant{n}_uom" for n in range(1, 7)] + ["formula_uom"])

SPLIT_UOM_LABELS_SQL = _split_sql(f"""
SELECT DISTINCT label FROM (
  SELECT unnest([{_UOM_COLUMNS}]) AS label FROM formulas
  UNION ALL SELECT unnest([proxy1_uom, proxy2_uom, proxy3_uom]) FROM proxies
  UNION ALL SELECT base_price_uom FROM base_prices) WHERE label IS NOT NULL""")

_WINDOW_SQL = ("CASE WHEN nullif({c}, 'NaN') IS NULL THEN {d} "
               "WHEN regexp_matches(regexp_replace(nullif({c}, 'NaN'), '^\\s+|\\s+$', '', 'g'), "
               "'^[+-]?[0-9]+(\\.0)?$') "
               "THEN TRY_CAST(regexp_extract(regexp_replace(nullif({c}, 'NaN'), '^\\s+|\\s+$', '', 'g'), "
               "'^([+-]?[0-9]+)', 1) AS INT) END")

CONTRACT_INPUT_SLOTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"""SELECT material_nbr, nullif(supplier, 'NaN') AS supplier, {n} AS slot, input{n} AS mnemonic,
       nullif(input{n}_uom, 'NaN') AS uom, {_WINDOW_SQL.format(c=f'input{n}_avg_months', d=1)} AS avg_months,
       {_WINDOW_SQL.format(c=f'input{n}_delay_months', d=0)} AS delay_months
FROM formulas WHERE nullif(material_nbr, 'NaN') IS NOT NULL AND nullif(input{n}, 'NaN') IS NOT NULL"""
    for n in range(1, 6)) + ") WHERE avg_months >= 1 AND delay_months >= 0"

PROXY_SLOTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"""SELECT material_nbr, nullif(supplier, 'NaN') AS supplier, nullif(mnemonic, 'NaN') AS mnemonic,
       {n} AS priority, proxy{n} AS proxy_mnemonic, nullif(proxy{n}_uom, 'NaN') AS proxy_uom
FROM proxies WHERE nullif(material_nbr, 'NaN') IS NOT NULL AND nullif(proxy{n}, 'NaN') IS NOT NULL"""
    for n in range(1, 4)) + ")"

UNPRICED_CONTRACT_INPUTS_SQL = f"""
WITH slots AS ({CONTRACT_INPUT_SLOTS_SQL}), preferred AS ({PREFER_SOURCE_PRICES_SQL})
SELECT material_nbr, supplier, slot, mnemonic FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM preferred p WHERE p.mnemonic = s.mnemonic AND p.price IS NOT NULL
                  AND {VALID_LABEL_SQL.format(c='p.period')})
"""

MISSING_UOM_ISSUES_SQL = f"""
WITH slots AS ({CONTRACT_INPUT_SLOTS_SQL}),
split AS ({_split_sql('SELECT DISTINCT uom AS label FROM (' + CONTRACT_INPUT_SLOTS_SQL + ') WHERE uom IS NOT NULL')}),
cu AS ({CLEAN_UOM_RATIOS_SQL})
SELECT s.material_nbr, s.supplier, s.slot, s.mnemonic, s.uom, sp.unit, 'missing_uom' AS issue
FROM slots s JOIN split sp ON sp.label = s.uom
WHERE sp.takes_part AND sp.unit IS NOT NULL AND sp.unit <> 'MT'
  AND sp.unit NOT IN (SELECT unit FROM cu WHERE NOT conflict)
"""

MISSING_FX_ISSUES_SQL = f"""
WITH slots AS ({CONTRACT_INPUT_SLOTS_SQL}),
split AS ({_split_sql('SELECT DISTINCT uom AS label FROM (' + CONTRACT_INPUT_SLOTS_SQL + ') WHERE uom IS NOT NULL')}),
fx AS ({CLEAN_FX_RATES_SQL}),
ext AS ({EXTEND_INDEX_SERIES_SQL})
SELECT s.material_nbr, s.supplier, s.slot, s.mnemonic, e.month, sp.currency, 'missing_fx' AS issue
FROM slots s JOIN split sp ON sp.label = s.uom JOIN ext e ON e.mnemonic = s.mnemonic
WHERE sp.takes_part AND sp.currency IS NOT NULL AND sp.currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM fx WHERE NOT fx.conflict AND fx.currency = sp.currency
                  AND fx.period = strftime(e.month, '%Y-%m'))
"""

BEST_PROXY_PRICES_SQL = f"""
WITH calendar AS ({FORECAST_CALENDAR_SQL}),
preferred AS ({PREFER_SOURCE_PRICES_SQL}),
ps AS ({PROXY_SLOTS_SQL}),
cand AS (
  SELECT ps.material_nbr, ps.supplier, ps.mnemonic, c.month, ps.priority, ps.proxy_mnemonic,
         ps.proxy_uom, p.price
  FROM ps JOIN calendar c ON c.mnemonic = ps.mnemonic
  JOIN preferred p ON p.mnemonic = ps.proxy_mnemonic AND p.period = strftime(c.month, '%Y-%m')
  WHERE ps.supplier IS NOT NULL AND ps.mnemonic IS NOT NULL AND p.price IS NOT NULL)
SELECT material_nbr, supplier, mnemonic, month, CAST(priority AS INT) AS priority, proxy_mnemonic,
       proxy_uom, price
FROM (SELECT *, row_number() OVER (PARTITION BY material_nbr, supplier, mnemonic, month
        ORDER BY priority, proxy_mnemonic, proxy_uom NULLS LAST) AS rn FROM cand)
WHERE rn = 1
"""

CONTRACT_INPUT_AVERAGES_SQL = f"""
WITH ext AS ({EXTEND_INDEX_SERIES_SQL}),
slots AS (SELECT DISTINCT material_nbr, supplier, slot, mnemonic, avg_months, delay_months
          FROM ({CONTRACT_INPUT_SLOTS_SQL})),
bp AS ({BEST_PROXY_PRICES_SQL}),
rows AS (
  SELECT s.material_nbr, s.supplier, s.slot, s.mnemonic, s.avg_months, s.delay_months,
         t.month AS t, t.forecast_flag AS t_flag, w.month AS w_month, w.forecast_flag AS w_flag,
         CASE WHEN w.source_price IS NOT NULL THEN w.source_price
              WHEN b.price IS NOT NULL THEN b.price
              ELSE CAST(w.calc_price AS DECIMAL(38,18)) END AS price,
         CASE WHEN w.source_price IS NULL AND b.price IS NOT NULL THEN b.proxy_uom END AS proxy_uom,
         CASE WHEN w.month IS NULL THEN NULL
              WHEN w.source_price IS NOT NULL THEN 'Index Source Data'
              WHEN b.price IS NOT NULL THEN 'Based on ' || b.proxy_mnemonic
              ELSE 'Calculated' END AS label
  FROM slots s JOIN ext t ON t.mnemonic = s.mnemonic
  LEFT JOIN ext w ON w.mnemonic = s.mnemonic
    AND w.month > t.month - to_months(s.avg_months + s.delay_months)
    AND w.month <= t.month - to_months(s.delay_months)
  LEFT JOIN bp b ON b.material_nbr = s.material_nbr AND b.supplier = s.supplier
    AND b.mnemonic = s.mnemonic AND b.month = w.month)
SELECT material_nbr, supplier, CAST(slot AS INT) AS slot, mnemonic, CAST(avg_months AS INT) AS avg_months,
       CAST(delay_months AS INT) AS delay_months, t AS month, proxy_uom,
       CASE WHEN count(price) = 0 THEN NULL ELSE CAST(sum(price) AS DOUBLE) / count(price) END AS avg_price,
       CAST(greatest(count(w_month), 1) AS INT) AS n_months, min(w_month) AS first_month,
       max(w_month) AS last_month,
       CASE WHEN count(w_month) = 0 THEN NULL WHEN bool_or(w_flag = 'Y') THEN 'Y' ELSE 'N' END AS forecast_flag,
       CASE WHEN any_value(t_flag) = 'N' THEN '' WHEN count(w_month) = 0 THEN 'Calculated'
            ELSE max(label) END AS provenance
FROM rows
GROUP BY material_nbr, supplier, slot, mnemonic, avg_months, delay_months, t, proxy_uom
HAVING greatest(count(w_month), 1) = avg_months
"""

MATERIAL_BASE_PRICES_BY_MONTH_SQL = f"""
WITH ext AS ({EXTEND_INDEX_SERIES_SQL}),
slots AS ({CONTRACT_INPUT_SLOTS_SQL}),
clean AS ({CLEAN_BASE_PRICES_SQL}),
r AS (SELECT DISTINCT s.material_nbr, s.supplier, e.month FROM slots s JOIN ext e ON e.mnemonic = s.mnemonic
      WHERE s.slot = 1 AND s.supplier IS NOT NULL),
cand AS (
  SELECT r.*, c.base_price, c.base_price_uom,
         row_number() OVER (PARTITION BY r.material_nbr, r.supplier, r.month ORDER BY c.effective DESC NULLS LAST,
           c.base_price DESC NULLS LAST, c.base_price_uom ASC NULLS LAST) AS rn
  FROM r LEFT JOIN clean c ON NOT c.is_index AND c.item = r.material_nbr AND c.supplier = r.supplier
    AND c.effective <= r.month AND r.month < c.expires)
SELECT material_nbr, supplier, month, base_price, base_price_uom FROM cand WHERE rn = 1
"""

PROXY_COVERAGE_SQL = f"""
WITH inputs AS (SELECT DISTINCT material_nbr, supplier, mnemonic FROM ({CONTRACT_INPUT_SLOTS_SQL})
                WHERE supplier IS NOT NULL),
configured AS (SELECT material_nbr, supplier, mnemonic, count(DISTINCT proxy_mnemonic) AS n
               FROM ({PROXY_SLOTS_SQL}) GROUP BY ALL),
best AS ({BEST_PROXY_PRICES_SQL})
SELECT i.material_nbr, i.supplier, i.mnemonic, c.month, CAST(coalesce(p.n, 0) AS INT) AS n_proxies,
       b.month IS NOT NULL AS covered
FROM inputs i JOIN ({FORECAST_CALENDAR_SQL}) c USING (mnemonic)
LEFT JOIN configured p ON (p.material_nbr, p.supplier, p.mnemonic) = (i.material_nbr, i.supplier, i.mnemonic)
LEFT JOIN best b ON (b.material_nbr, b.supplier, b.mnemonic, b.month) = (i.material_nbr, i.supplier, i.mnemonic, c.month)
"""
