-- The month-end forecast under four scenarios.
WITH st AS (SELECT trim(key) AS key, value, line_no FROM settings_sheet WHERE trim(key) <> ''),
last_val AS (SELECT key, arg_max(trim(value), line_no) AS value FROM st GROUP BY key),
cfg AS (SELECT
  coalesce((SELECT TRY_CAST(value AS DOUBLE) FROM last_val WHERE key = 'revenue_target_mtd'), 28000000) AS target,
  coalesce((SELECT TRY_CAST(value AS INTEGER) FROM last_val WHERE key = 'month_days'), 30) AS month_days,
  coalesce((SELECT TRY_CAST(value AS DOUBLE) FROM last_val WHERE key = 'historical_collection_rate'), 0.84) AS rate),
d AS (SELECT CAST(sale_date AS DATE) AS day, sum(net_amount) AS rev FROM sale_orders WHERE status = 'Confirmed'
      GROUP BY 1 ORDER BY 1 DESC LIMIT 7),
x AS (SELECT
  (SELECT coalesce(avg(CAST(rev AS DOUBLE)), 0) FROM d) AS avg_daily,
  (SELECT count(*) FROM sale_orders WHERE status = 'Confirmed' AND sale_date >= TIMESTAMP '2026-05-12') * 1.0
    / greatest(1, (SELECT count(*) FROM leads WHERE assigned_date >= TIMESTAMP '2026-05-12')) AS cvr0,
  (SELECT count(*) FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')) AS open_leads,
  (SELECT CAST(coalesce(sum(amount_due - amount_collected), 0) AS DOUBLE) FROM collections
     WHERE status IN ('Overdue', 'Partial')) AS emi_due),
y AS (SELECT avg_daily * (month_days - 11) * 0.3 + open_leads * (CASE WHEN cvr0 = 0 THEN 0.087 ELSE cvr0 END) * 77900 * 0.4
             + emi_due * rate * 0.2 AS base, target FROM x, cfg),
s AS (SELECT * FROM (VALUES ('cvr_rising', 0.05), ('cvr_falling', -0.05), ('manipulation', -0.10), ('base', 0.0)) t(scenario, adjustment))
SELECT scenario, CAST(adjustment AS DOUBLE) AS adjustment,
       CAST(floor(base * (1 + adjustment) + 0.5) AS BIGINT) AS forecast_eom,
       CAST(floor(target - base * (1 + adjustment) + 0.5) AS BIGINT) AS gap_to_target
FROM y, s
