-- Open-lead counts per rep name and call-age bucket.
WITH a AS (SELECT assigned_bd_id,
             CASE WHEN last_call_date IS NULL THEN '15+d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 1 THEN '0-1d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 3 THEN '2-3d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 7 THEN '4-7d'
                  WHEN DATE '2026-06-11' - CAST(last_call_date AS DATE) <= 15 THEN '8-15d' ELSE '15+d' END AS age_bucket
           FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost'))
SELECT b.name AS bd_name, a.age_bucket, count(*) AS n
FROM a JOIN bds b ON b.bd_id = a.assigned_bd_id GROUP BY 1, 2
