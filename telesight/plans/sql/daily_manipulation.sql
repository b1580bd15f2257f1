-- Per rep and day: six faked-activity signals and their total.
WITH uc AS (SELECT DISTINCT * FROM calls),
c AS (SELECT * FROM uc WHERE bd_id IS NOT NULL),
d AS (SELECT bd_id, CAST(call_timestamp AS DATE) AS call_date, count(*) AS n,
             count(*) FILTER (WHERE duration_seconds = 0) AS zero, count(*) FILTER (WHERE duration_seconds > 30) AS conn,
             coalesce(sum(duration_seconds), 0) AS talk, count(*) FILTER (WHERE hour(call_timestamp) = 23) AS late
      FROM c GROUP BY 1, 2),
b AS (SELECT DISTINCT x.bd_id, CAST(x.call_timestamp AS DATE) AS call_date FROM c x JOIN c y
        ON y.bd_id = x.bd_id AND y.lead_id = x.lead_id AND x.lead_id IS NOT NULL
       AND y.call_timestamp BETWEEN x.call_timestamp - INTERVAL 3600 SECOND AND x.call_timestamp
      GROUP BY x.call_id, x.bd_id, x.call_timestamp HAVING count(*) >= 5),
g AS (SELECT bd_id, CAST(scheduled_date AS DATE) AS call_date, count(*) FILTER (WHERE status = 'Missed') AS missed
      FROM followups WHERE bd_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT bd_id, count(*) AS sales FROM sale_orders WHERE status = 'Confirmed' GROUP BY 1),
a AS (SELECT assigned_bd_id AS bd_id, count(*) AS assigned FROM leads GROUP BY 1),
j AS (SELECT d.*, b.bd_id IS NOT NULL AS burst, coalesce(g.missed, 0) AS missed, coalesce(s.sales, 0) AS sales,
             coalesce(a.assigned, 0) AS assigned
      FROM d LEFT JOIN b ON b.bd_id = d.bd_id AND b.call_date = d.call_date
      LEFT JOIN g ON g.bd_id = d.bd_id AND g.call_date = d.call_date
      LEFT JOIN s ON s.bd_id = d.bd_id LEFT JOIN a ON a.bd_id = d.bd_id),
k AS (SELECT bd_id, call_date,
        CASE WHEN zero * 10 > n THEN 20 ELSE 0 END AS zero_sec, CASE WHEN burst THEN 15 ELSE 0 END AS rapid_dial,
        CASE WHEN missed > 3 THEN 15 ELSE 0 END AS ghost_followup, CASE WHEN late > 2 THEN 10 ELSE 0 END AS after_hours,
        CASE WHEN conn > 0 AND talk < conn * 30 THEN 10 ELSE 0 END AS short_calls,
        CASE WHEN sales * 10 > assigned AND conn > 0 AND talk < conn * 120 THEN 10 ELSE 0 END AS inflated_cvr
      FROM j)
SELECT bd_id, call_date, CAST(zero_sec AS INTEGER) AS zero_sec, CAST(rapid_dial AS INTEGER) AS rapid_dial,
       CAST(ghost_followup AS INTEGER) AS ghost_followup, CAST(after_hours AS INTEGER) AS after_hours,
       CAST(short_calls AS INTEGER) AS short_calls, CAST(inflated_cvr AS INTEGER) AS inflated_cvr,
       CAST(zero_sec + rapid_dial + ghost_followup + after_hours + short_calls + inflated_cvr AS INTEGER) AS score
FROM k
