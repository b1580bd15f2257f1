-- Zero-filled rep series on the dates present in the recent daily call report.
WITH uc AS (SELECT DISTINCT * FROM calls),
d AS (SELECT c.bd_id, b.name AS bd_name, CAST(c.call_timestamp AS DATE) AS call_date, count(*) AS total_calls,
             count(*) FILTER (WHERE duration_seconds > 30) AS connected_calls,
             count(*) FILTER (WHERE duration_seconds = 0) AS zero_sec_calls
      FROM uc c JOIN bds b ON b.bd_id = c.bd_id WHERE CAST(c.call_timestamp AS DATE) >= DATE '2026-05-28'
      GROUP BY 1, 2, 3),
axis AS (SELECT DISTINCT call_date FROM d),
reps AS (SELECT DISTINCT bd_id, bd_name FROM d)
SELECT r.bd_id, r.bd_name, a.call_date, coalesce(d.total_calls, 0) AS total_calls,
       coalesce(d.connected_calls, 0) AS connected_calls, coalesce(d.zero_sec_calls, 0) AS zero_sec_calls
FROM reps r CROSS JOIN axis a LEFT JOIN d ON d.bd_id = r.bd_id AND d.call_date = a.call_date
