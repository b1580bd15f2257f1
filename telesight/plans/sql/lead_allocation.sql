-- Current and recommended open leads per active rep, proportional to the rep score.
WITH uc AS (SELECT DISTINCT * FROM calls),
ca AS (SELECT bd_id, count(*) AS total, count(*) FILTER (WHERE duration_seconds > 30) AS conn,
              count(*) FILTER (WHERE duration_seconds = 0) AS zero, coalesce(sum(duration_seconds), 0) AS talk,
              count(*) FILTER (WHERE hour(call_timestamp) = 23) AS late,
              count(DISTINCT lead_id) FILTER (WHERE duration_seconds > 30) AS contacted FROM uc GROUP BY bd_id),
sa AS (SELECT bd_id, count(*) AS sales FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
fa AS (SELECT bd_id, count(*) AS fu, count(*) FILTER (WHERE status = 'Done') AS done FROM followups GROUP BY bd_id),
la AS (SELECT assigned_bd_id AS bd_id, count(*) AS assigned,
              count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')) AS cur FROM leads GROUP BY 1),
b AS (SELECT r.bd_id, coalesce(la.assigned, 0) AS assigned, coalesce(la.cur, 0) AS cur, coalesce(ca.contacted, 0) AS contacted,
             coalesce(ca.total, 0) AS total, coalesce(ca.conn, 0) AS conn, coalesce(ca.zero, 0) AS zero,
             coalesce(ca.talk, 0) AS talk, coalesce(ca.late, 0) AS late, coalesce(sa.sales, 0) AS sales,
             coalesce(fa.fu, 0) AS fu, coalesce(fa.done, 0) AS done
      FROM bds r LEFT JOIN ca ON ca.bd_id = r.bd_id LEFT JOIN sa ON sa.bd_id = r.bd_id
      LEFT JOIN fa ON fa.bd_id = r.bd_id LEFT JOIN la ON la.bd_id = r.bd_id WHERE r.status = 'Active'),
k AS (SELECT *, least(100, (CASE WHEN zero * 10 > total THEN 20 ELSE 0 END)
             + (CASE WHEN total > 0 AND talk < greatest(1, conn) * 30 THEN 10 ELSE 0 END)
             + (CASE WHEN late > 2 THEN 10 ELSE 0 END) + (CASE WHEN fu - done > 3 THEN 15 ELSE 0 END)
             + (CASE WHEN sales * 10 > assigned AND conn > 0 AND talk < conn * 120 THEN 10 ELSE 0 END)
             + (CASE WHEN zero * 10 > total * 6 THEN 23 ELSE 0 END)) AS manip FROM b),
s AS (SELECT *, floor(((CASE WHEN assigned = 0 THEN 0 ELSE sales * 1.0 / assigned END) * 0.4
                + (CASE WHEN fu = 0 THEN 0 ELSE done * 1.0 / fu END) * 0.25
                + (CASE WHEN assigned = 0 THEN 0 ELSE contacted * 1.0 / assigned END) * 0.2
                + (1 - manip / 100.0) * 0.15) * 100 + 0.5) / 100 AS bd_score FROM k),
e AS (SELECT *, manip <= 80 AND bd_score > 0 AS ok,
             (SELECT count(*) FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')) AS pool FROM s),
w AS (SELECT *, sum(CASE WHEN ok THEN bd_score ELSE 0 END) OVER () AS tw FROM e),
f AS (SELECT *, CASE WHEN ok AND tw > 0 THEN pool * bd_score / tw ELSE 0 END AS share FROM w),
g AS (SELECT *, floor(share) AS base, pool - sum(floor(share)) OVER () AS left_over,
             row_number() OVER (ORDER BY share - floor(share) DESC, bd_id) AS pos FROM f)
SELECT bd_id, bd_score, cur AS current,
       CAST(base + CASE WHEN ok AND tw > 0 AND pos <= left_over THEN 1 ELSE 0 END AS BIGINT) AS recommended
FROM g
