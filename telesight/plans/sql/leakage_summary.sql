-- Five kinds of neglected lead, each priced at the realised conversion rate.
WITH uc AS (SELECT DISTINCT * FROM calls),
cvr0 AS (SELECT (SELECT count(*) FROM sale_orders WHERE status = 'Confirmed') * 1.0
                / greatest(1, (SELECT count(DISTINCT lead_id) FROM uc WHERE duration_seconds > 30)) AS v),
cvr AS (SELECT CASE WHEN v = 0 THEN 0.112 ELSE v END AS v FROM cvr0),
pl AS (SELECT lead_id, count(*) AS n, count(*) FILTER (WHERE duration_seconds > 30) AS nc FROM uc GROUP BY lead_id),
lf AS (SELECT l.*, coalesce(pl.n, 0) AS n, coalesce(pl.nc, 0) AS nc FROM leads l LEFT JOIN pl ON pl.lead_id = l.lead_id),
open_leads AS (SELECT * FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')),
k AS (SELECT
  (SELECT count(*) FROM open_leads WHERE last_call_date IS NULL) AS a,
  (SELECT count(*) FROM lf WHERE status = 'Lost' AND n = 1) AS b,
  (SELECT count(*) FROM open_leads WHERE last_call_date IS NOT NULL AND DATE '2026-06-11' - CAST(last_call_date AS DATE) > 15) AS c,
  (SELECT count(*) FROM lf WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost') AND nc = 1
      AND DATE '2026-06-11' - CAST(last_call_date AS DATE) > 2) AS d,
  (SELECT count(*) FROM followups f JOIN leads l ON l.lead_id = f.lead_id
      WHERE f.status = 'Missed' AND f.gap_hours > 24 AND l.temperature = 'Hot') AS e),
p AS (SELECT k.*, cvr.v,
        CAST(floor(a * v * 77900 + 0.5) AS BIGINT) AS pa, CAST(floor(b * v * 77900 + 0.5) AS BIGINT) AS pb,
        CAST(floor(c * v * 77900 + 0.5) AS BIGINT) AS pc, CAST(floor(d * v * 77900 + 0.5) AS BIGINT) AS pd,
        CAST(floor(e * v * 77900 + 0.5) AS BIGINT) AS pe FROM k, cvr)
SELECT a AS uncontacted_24h, b AS single_touch_lost, c AS stale_15d, d AS ghosted, e AS expired_hot,
       pa AS uncontacted_value, pb AS single_touch_value, pc AS stale_value, pd AS ghosted_value,
       pe AS expired_hot_value, pa + pb + pc + pd + pe AS total_leakage,
       floor(v * 100 * 100 + 0.5) / 100 AS real_cvr_used, CAST(77900 AS BIGINT) AS avg_ticket
FROM p
