-- Drill-down of the oldest call-age bucket, first 200 leads, with dated no-contact flags.
WITH uc AS (SELECT DISTINCT * FROM calls),
o AS (SELECT lead_id, assigned_bd_id, last_call_date, name,
             CAST(DATE '2026-06-11' - CAST(last_call_date AS DATE) AS INTEGER) AS d
      FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')),
a AS (SELECT *, CASE WHEN d IS NULL THEN '15+d' WHEN d <= 1 THEN '0-1d' WHEN d <= 3 THEN '2-3d' WHEN d <= 7 THEN '4-7d'
                     WHEN d <= 15 THEN '8-15d' ELSE '15+d' END AS age_bucket FROM o),
hit AS (SELECT DISTINCT lead_id, DATE '2026-06-11' - CAST(call_timestamp AS DATE) AS i FROM uc
        WHERE duration_seconds > 30 AND CAST(call_timestamp AS DATE) BETWEEN DATE '2026-05-28' AND DATE '2026-06-11'),
g AS (SELECT a.lead_id, r.i, h.lead_id IS NULL AS uncalled FROM a CROSS JOIN range(0, 15) r(i)
      LEFT JOIN hit h ON h.lead_id = a.lead_id AND h.i = r.i),
f AS (SELECT lead_id, string_agg(CASE WHEN uncalled THEN '1' ELSE '0' END, '' ORDER BY i) AS flags,
             list({'date': DATE '2026-06-11' - CAST(i AS INTEGER), 'uncalled': uncalled} ORDER BY i) AS daywise
      FROM g GROUP BY lead_id),
j AS (SELECT a.lead_id, a.name AS lead_name, b.name AS bd_name, a.last_call_date, a.d AS days_since_last_call,
             a.age_bucket, f.flags AS daywise_flags, f.daywise
      FROM a JOIN bds b ON b.bd_id = a.assigned_bd_id JOIN f ON f.lead_id = a.lead_id WHERE a.age_bucket = '15+d')
SELECT * FROM j ORDER BY lead_id LIMIT 200
