-- Prioritised threshold alerts for 2026-06-11 (shares as ratios).
WITH uc AS (SELECT DISTINCT * FROM calls),
reached AS (SELECT DISTINCT lead_id FROM uc WHERE duration_seconds > 30 AND lead_id IS NOT NULL),
act AS (SELECT bd_id FROM bds WHERE status = 'Active'),
ca AS (SELECT bd_id, count(*) AS total, count(*) FILTER (WHERE duration_seconds > 30) AS conn,
              count(*) FILTER (WHERE duration_seconds = 0) AS zero, coalesce(sum(duration_seconds), 0) AS talk,
              count(*) FILTER (WHERE hour(call_timestamp) = 23) AS late FROM uc GROUP BY bd_id),
sa AS (SELECT bd_id, count(*) AS sales FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
fa AS (SELECT bd_id, count(*) AS fu, count(*) FILTER (WHERE status = 'Done') AS done,
              avg(CAST(gap_hours AS DOUBLE)) AS gap FROM followups GROUP BY bd_id),
la AS (SELECT assigned_bd_id AS bd_id, count(*) AS assigned,
              count(*) FILTER (WHERE lead_id NOT IN (SELECT lead_id FROM reached)) AS un FROM leads GROUP BY 1),
r AS (SELECT a.bd_id, coalesce(ca.total, 0) AS total, coalesce(ca.conn, 0) AS conn, coalesce(ca.zero, 0) AS zero,
             coalesce(ca.talk, 0) AS talk, coalesce(ca.late, 0) AS late, coalesce(sa.sales, 0) AS sales,
             coalesce(fa.fu, 0) AS fu, coalesce(fa.done, 0) AS done, fa.gap, coalesce(la.assigned, 0) AS assigned,
             coalesce(la.un, 0) AS un
      FROM act a LEFT JOIN ca ON ca.bd_id = a.bd_id LEFT JOIN sa ON sa.bd_id = a.bd_id
      LEFT JOIN fa ON fa.bd_id = a.bd_id LEFT JOIN la ON la.bd_id = a.bd_id),
m AS (SELECT *, least(100, (CASE WHEN zero * 10 > total THEN 20 ELSE 0 END)
             + (CASE WHEN total > 0 AND talk < greatest(1, conn) * 30 THEN 10 ELSE 0 END)
             + (CASE WHEN late > 2 THEN 10 ELSE 0 END) + (CASE WHEN fu - done > 3 THEN 15 ELSE 0 END)
             + (CASE WHEN sales * 10 > assigned AND conn > 0 AND talk < conn * 120 THEN 10 ELSE 0 END)
             + (CASE WHEN zero * 10 > total * 6 THEN 23 ELSE 0 END)) AS manip FROM r),
cpl AS (SELECT source, sum(spend) FILTER (WHERE start_date >= DATE '2026-06-01' AND start_date < DATE '2026-07-01')
                 / nullif(sum(leads_generated) FILTER (WHERE start_date >= DATE '2026-06-01' AND start_date < DATE '2026-07-01'), 0) AS cur,
               sum(spend) FILTER (WHERE start_date >= DATE '2026-05-01' AND start_date < DATE '2026-06-01')
                 / nullif(sum(leads_generated) FILTER (WHERE start_date >= DATE '2026-05-01' AND start_date < DATE '2026-06-01'), 0) AS prev
        FROM campaigns GROUP BY source),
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
  (SELECT count(*) FROM (SELECT bd_id FROM uc GROUP BY bd_id
                         HAVING count(*) FILTER (WHERE duration_seconds = 0) * 10 > count(*) * 6)) AS flagged),
f AS (SELECT (avg_daily * (month_days - 11) * 0.3 + open_leads * (CASE WHEN cvr0 = 0 THEN 0.087 ELSE cvr0 END) * 77900 * 0.4
              + emi_due * rate * 0.2) * (CASE WHEN flagged > 0 THEN 0.9 ELSE 1.0 END) AS fc, target FROM x, cfg),
coll AS (SELECT CASE WHEN coalesce(sum(amount_due), 0) = 0 THEN 0
                     ELSE CAST(coalesce(sum(amount_collected), 0) AS DOUBLE) / CAST(sum(amount_due) AS DOUBLE) END AS v FROM collections)
SELECT 'P0' AS priority, 'manipulation' AS rule, bd_id AS entity, CAST(manip AS DOUBLE) AS value, 80.0 AS threshold FROM m WHERE manip > 80
UNION ALL SELECT 'P0', 'uncontacted', bd_id, CASE WHEN assigned = 0 THEN 0 ELSE un * 1.0 / assigned END, 0.25 FROM m
  WHERE CASE WHEN assigned = 0 THEN 0 ELSE un * 1.0 / assigned END > 0.25
UNION ALL SELECT 'P1', 'chase', bd_id, CASE WHEN fu = 0 THEN 0 ELSE done * 1.0 / fu END, 0.65 FROM m
  WHERE CASE WHEN fu = 0 THEN 0 ELSE done * 1.0 / fu END < 0.65
UNION ALL SELECT 'P1', 'gap', bd_id, gap, 48.0 FROM m WHERE gap > 48
UNION ALL SELECT 'P1', 'cpl_rise', source, CAST((cur - prev) / prev AS DOUBLE), 0.30 FROM cpl WHERE prev > 0 AND (cur - prev) / prev > 0.30
UNION ALL SELECT 'P2', 'forecast', 'company', CASE WHEN target = 0 THEN 0 ELSE (target - fc) / target END, 0.25 FROM f
  WHERE CASE WHEN target = 0 THEN 0 ELSE (target - fc) / target END > 0.25
UNION ALL SELECT 'P2', 'collections', 'company', v, 0.90 FROM coll WHERE v < 0.90
