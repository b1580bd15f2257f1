-- Per rep: CRM logging share and delay, and leads without a recent update.
WITH uc AS (SELECT DISTINCT * FROM calls),
c AS (SELECT bd_id, count(*) AS n, count(*) FILTER (WHERE crm_logged = 1) AS logged,
             avg(epoch_us(crm_log_time - call_timestamp) / 3600000000.0) FILTER (WHERE crm_logged = 1 AND crm_log_time IS NOT NULL) AS lag
      FROM uc WHERE bd_id IS NOT NULL GROUP BY bd_id),
s AS (SELECT assigned_bd_id AS bd_id, count(*) AS stale FROM leads
      WHERE last_crm_update IS NULL OR last_crm_update < TIMESTAMP '2026-06-04' GROUP BY 1)
SELECT b.bd_id,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE floor(c.logged * 100.0 / c.n * 10 + 0.5) / 10 END AS logged_pct,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE c.logged * 1.0 / c.n END >= 0.80 AS meets_log_target,
       c.lag AS mean_lag_hours, c.lag < 2 AS meets_lag_target, coalesce(s.stale, 0) AS stale_notes
FROM bds b LEFT JOIN c ON c.bd_id = b.bd_id LEFT JOIN s ON s.bd_id = b.bd_id
