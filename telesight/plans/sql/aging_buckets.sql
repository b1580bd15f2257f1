-- Open-lead counts for the five call-age buckets.
WITH a AS (SELECT last_call_date,
             CASE WHEN last_call_date IS NULL THEN '15+d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 1 THEN '0-1d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 3 THEN '2-3d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 7 THEN '4-7d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 15 THEN '8-15d' ELSE '15+d' END AS b
           FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')),
k AS (SELECT * FROM (VALUES (1, '0-1d'), (2, '2-3d'), (3, '4-7d'), (4, '8-15d'), (5, '15+d')) t(position, bucket))
SELECT CAST(k.position AS INTEGER) AS position, k.bucket, count(a.b) AS count,
       count(a.b) FILTER (WHERE a.last_call_date IS NULL) AS never_called
FROM k LEFT JOIN a ON a.b = k.bucket GROUP BY 1, 2
