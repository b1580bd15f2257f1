-- Open leads with call age, bucket and the 15-day no-contact map.
WITH uc AS (SELECT DISTINCT * FROM calls),
open_leads AS (
  SELECT lead_id, assigned_bd_id, last_call_date,
         CAST(DATE '2026-06-11' - CAST(last_call_date AS DATE) AS INTEGER) AS d
  FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')),
hit AS (
  SELECT DISTINCT lead_id, DATE '2026-06-11' - CAST(call_timestamp AS DATE) AS i
  FROM uc WHERE duration_seconds > 30 AND lead_id IS NOT NULL
    AND CAST(call_timestamp AS DATE) BETWEEN DATE '2026-05-28' AND DATE '2026-06-11'),
grid AS (
  SELECT o.lead_id, g.i, CASE WHEN h.lead_id IS NULL THEN '1' ELSE '0' END AS ch
  FROM open_leads o CROSS JOIN range(0, 15) g(i)
  LEFT JOIN hit h ON h.lead_id = o.lead_id AND h.i = g.i),
flags AS (SELECT lead_id, string_agg(ch, '' ORDER BY i) AS daywise_flags FROM grid GROUP BY lead_id)
SELECT o.lead_id, o.assigned_bd_id, o.last_call_date, o.d AS days_since_last_call,
       CASE WHEN o.d IS NULL THEN '15+d' WHEN o.d <= 1 THEN '0-1d' WHEN o.d <= 3 THEN '2-3d'
            WHEN o.d <= 7 THEN '4-7d' WHEN o.d <= 15 THEN '8-15d' ELSE '15+d' END AS age_bucket,
       f.daywise_flags
FROM open_leads o JOIN flags f USING (lead_id)
