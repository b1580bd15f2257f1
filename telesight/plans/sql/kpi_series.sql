-- Daily, month-to-date and previous-month-to-date values of six KPIs from 2025-12-01 to 2026-06-11.
WITH uc AS (SELECT DISTINCT * FROM calls),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-11-01', DATE '2026-06-12', INTERVAL 1 DAY) t(d)),
k AS (SELECT * FROM (VALUES ('leads'), ('contacts'), ('sales'), ('revenue'), ('collections'), ('followups_done')) t(kpi)),
v AS (
  SELECT 'leads' AS kpi, CAST(assigned_date AS DATE) AS day, count(*)::DOUBLE AS value FROM leads GROUP BY 2
  UNION ALL SELECT 'contacts', CAST(call_timestamp AS DATE), count(DISTINCT lead_id)::DOUBLE FROM uc
    WHERE duration_seconds > 30 AND lead_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sales', CAST(sale_date AS DATE), count(*)::DOUBLE FROM sale_orders WHERE status = 'Confirmed' GROUP BY 2
  UNION ALL SELECT 'revenue', CAST(sale_date AS DATE), CAST(sum(net_amount) AS DOUBLE) FROM sale_orders WHERE status = 'Confirmed' GROUP BY 2
  UNION ALL SELECT 'collections', payment_date, CAST(sum(amount_collected) AS DOUBLE) FROM collections GROUP BY 2
  UNION ALL SELECT 'followups_done', CAST(scheduled_date AS DATE), count(*)::DOUBLE FROM followups WHERE status = 'Done' GROUP BY 2),
s AS (SELECT k.kpi, days.day, coalesce(v.value, 0) AS value FROM k CROSS JOIN days LEFT JOIN v ON v.kpi = k.kpi AND v.day = days.day),
m AS (SELECT *, sum(value) OVER (PARTITION BY kpi, date_trunc('month', day) ORDER BY day) AS mtd FROM s),
j AS (SELECT a.*, coalesce(b.mtd, 0) AS prev_month_mtd FROM m a LEFT JOIN m b
        ON b.kpi = a.kpi AND b.day = CAST(a.day - INTERVAL 1 MONTH AS DATE))
SELECT kpi, day, value, mtd, prev_month_mtd,
       CASE WHEN prev_month_mtd = 0 THEN NULL ELSE (mtd - prev_month_mtd) / prev_month_mtd END AS mtd_change
FROM j WHERE day >= DATE '2025-12-01'
