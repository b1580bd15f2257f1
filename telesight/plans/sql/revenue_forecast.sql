-- Month-end forecast for 2026-06-11 from run rate, pipeline and receivables.
WITH uc AS (SELECT DISTINCT * FROM calls),
st AS (SELECT trim(key) AS key, value, line_no FROM settings_sheet WHERE trim(key) <> ''),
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
     WHERE status IN ('Overdue', 'Partial')) AS emi_due,
  (SELECT CAST(coalesce(sum(net_amount), 0) AS DOUBLE) FROM sale_orders WHERE status = 'Confirmed') AS revenue,
  (SELECT count(*) FROM (SELECT bd_id FROM uc GROUP BY bd_id
                         HAVING count(*) FILTER (WHERE duration_seconds = 0) * 10 > count(*) * 6)) AS flagged),
y AS (SELECT x.*, cfg.*, month_days - 11 AS remaining,
             CASE WHEN cvr0 = 0 THEN 0.087 ELSE cvr0 END AS rcvr,
             CASE WHEN flagged > 0 THEN -0.10 ELSE 0.0 END AS adj FROM x, cfg),
z AS (SELECT y.*, avg_daily * remaining AS run_rate, open_leads * rcvr * 77900 AS pipeline,
             (avg_daily * remaining * 0.3 + open_leads * rcvr * 77900 * 0.4 + emi_due * rate * 0.2) * (1 + adj) AS fc
      FROM y)
SELECT CAST(remaining AS INTEGER) AS remaining_days, CAST(floor(run_rate + 0.5) AS BIGINT) AS run_rate,
       rcvr AS rolling_cvr, CAST(floor(pipeline + 0.5) AS BIGINT) AS pipeline,
       CAST(floor(emi_due + 0.5) AS BIGINT) AS emi_due, rate AS collection_rate, adj AS adjustment,
       CASE WHEN flagged > 0 THEN 'Manipulation detected' ELSE 'CVR stable' END AS adjustment_label,
       CAST(floor(fc + 0.5) AS BIGINT) AS forecast_eom, CAST(floor(target + 0.5) AS BIGINT) AS target,
       CAST(floor(revenue + 0.5) AS BIGINT) AS collected_so_far,
       CAST(floor(target - fc + 0.5) AS BIGINT) AS gap_to_target,
       CAST(CASE WHEN remaining = 0 THEN 0 ELSE floor((target - revenue) / remaining + 0.5) END AS BIGINT) AS required_daily,
       'High' AS confidence
FROM z
