-- Typed reporting settings with defaults.
WITH sheet AS (SELECT trim(key) AS key, trim(value) AS value, line_no FROM settings_sheet WHERE trim(key) <> ''),
last_val AS (SELECT key, arg_max(value, line_no) AS value FROM sheet GROUP BY key)
SELECT coalesce((SELECT TRY_CAST(value AS DOUBLE) FROM last_val WHERE key = 'revenue_target_mtd'), 28000000) AS revenue_target_mtd,
       coalesce((SELECT TRY_CAST(value AS INTEGER) FROM last_val WHERE key = 'month_days'), 30) AS month_days,
       coalesce((SELECT TRY_CAST(value AS DOUBLE) FROM last_val WHERE key = 'historical_collection_rate'), 0.84) AS historical_collection_rate,
       coalesce((SELECT TRY_CAST(value AS DATE) FROM last_val WHERE key = 'current_date'), DATE '2026-06-11') AS as_of
