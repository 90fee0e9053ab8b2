"""Reference SQL (DuckDB dialect) for the exchange-rate jobs with the default parameters."""

FX_FLATTEN_QUOTES_SQL = """
SELECT payload_id, right(q.key, 3) AS currency, q.value AS rate, source, q.key AS pair,
    to_timestamp(timestamp) AS ts_utc,
    timezone('America/Argentina/Buenos_Aires', to_timestamp(timestamp)) AS ts_local
FROM (SELECT payload_id, source, timestamp, unnest(map_entries(quotes)) AS q
      FROM fx_payloads WHERE success AND quotes IS NOT NULL)
"""

FX_PAYLOAD_REJECTS_SQL = """
SELECT payload_id, received_at, error.code AS error_code, error.info AS error_info
FROM fx_payloads WHERE NOT success OR quotes IS NULL
"""

FX_WEEKLY_HISTORY_SQL = f"""
WITH q AS ({FX_FLATTEN_QUOTES_SQL}),
weeks AS (
    SELECT CAST(d AS DATE) AS week_date
    FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) = 1
),
ranked AS (
    SELECT w.week_date, q.currency, q.pair, q.rate, q.ts_utc, q.ts_local,
        row_number() OVER (PARTITION BY w.week_date, q.currency ORDER BY q.ts_utc DESC, q.payload_id) AS r
    FROM q JOIN weeks w ON CAST(timezone('UTC', q.ts_utc) AS DATE) = w.week_date
    WHERE q.currency IN ('ARS', 'BRL', 'MXN', 'COP', 'PEN', 'CLP')
)
SELECT week_date, currency, pair, rate, ts_utc, ts_local FROM ranked WHERE r = 1
"""

FX_WEEK_OVER_WEEK_SQL = f"""
WITH h AS ({FX_WEEKLY_HISTORY_SQL}),
l AS (SELECT week_date, currency, rate, lag(rate) OVER (PARTITION BY currency ORDER BY week_date) AS prev FROM h)
SELECT week_date, currency, rate,
    CASE WHEN prev IS NOT NULL AND prev <> 0 THEN rate / prev - 1 END AS wow_change,
    CASE WHEN prev IS NOT NULL AND prev <> 0 THEN rate - prev END AS delta
FROM l
"""

FX_WIDE_RATES_SQL = f"""
WITH h AS ({FX_WEEKLY_HISTORY_SQL})
SELECT week_date,
    max(rate) FILTER (WHERE currency = 'ARS') AS ARS, max(rate) FILTER (WHERE currency = 'BRL') AS BRL,
    max(rate) FILTER (WHERE currency = 'MXN') AS MXN, max(rate) FILTER (WHERE currency = 'COP') AS COP,
    max(rate) FILTER (WHERE currency = 'PEN') AS PEN, max(rate) FILTER (WHERE currency = 'CLP') AS CLP
FROM h WHERE rate IS NOT NULL GROUP BY week_date
"""

FX_WIDE_PCT_SQL = f"""
WITH w AS ({FX_WEEK_OVER_WEEK_SQL})
SELECT week_date,
    round_even(max(wow_change) FILTER (WHERE currency = 'ARS') * 100, 3) AS ARS,
    round_even(max(wow_change) FILTER (WHERE currency = 'BRL') * 100, 3) AS BRL,
    round_even(max(wow_change) FILTER (WHERE currency = 'MXN') * 100, 3) AS MXN,
    round_even(max(wow_change) FILTER (WHERE currency = 'COP') * 100, 3) AS COP,
    round_even(max(wow_change) FILTER (WHERE currency = 'PEN') * 100, 3) AS PEN,
    round_even(max(wow_change) FILTER (WHERE currency = 'CLP') * 100, 3) AS CLP
FROM w GROUP BY week_date
"""
