-- Per active rep scorecard with manipulation score, weighted score and status.
WITH uc AS (SELECT DISTINCT * FROM calls),
ca AS (SELECT bd_id, count(*) AS total, count(*) FILTER (WHERE duration_seconds > 30) AS conn,
              count(*) FILTER (WHERE duration_seconds = 0) AS zero, coalesce(sum(duration_seconds), 0) AS talk,
              count(*) FILTER (WHERE hour(call_timestamp) = 23) AS late,
              count(DISTINCT lead_id) FILTER (WHERE duration_seconds > 30) AS contacted
       FROM uc GROUP BY bd_id),
sa AS (SELECT bd_id, count(*) AS sales, sum(net_amount) AS rev FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
fa AS (SELECT bd_id, count(*) AS fu, count(*) FILTER (WHERE status = 'Done') AS done FROM followups GROUP BY bd_id),
la AS (SELECT assigned_bd_id AS bd_id, count(*) AS assigned FROM leads GROUP BY 1),
m AS (SELECT lead_id, assigned_bd_id FROM leads
      WHERE assigned_date >= TIMESTAMP '2026-06-01' AND assigned_date < TIMESTAMP '2026-07-01'),
b AS (SELECT DISTINCT lead_id FROM sale_orders WHERE status = 'Confirmed'
      AND sale_date >= TIMESTAMP '2026-06-01' AND sale_date < TIMESTAMP '2026-07-01'),
mc AS (SELECT m.assigned_bd_id AS bd_id, count(DISTINCT m.lead_id) AS ml, count(DISTINCT b.lead_id) AS mk
       FROM m LEFT JOIN b ON b.lead_id = m.lead_id GROUP BY 1),
base AS (
  SELECT r.bd_id, r.name, coalesce(t.name, '—') AS tl,
         coalesce(la.assigned, 0) AS assigned, coalesce(ca.contacted, 0) AS contacted,
         coalesce(ca.total, 0) AS total, coalesce(ca.conn, 0) AS conn, coalesce(ca.zero, 0) AS zero,
         coalesce(ca.talk, 0) AS talk, coalesce(ca.late, 0) AS late,
         coalesce(sa.sales, 0) AS sales, CAST(coalesce(sa.rev, 0) AS DOUBLE) AS revenue,
         coalesce(fa.fu, 0) AS fu, coalesce(fa.done, 0) AS done,
         coalesce(mc.ml, 0) AS ml, coalesce(mc.mk, 0) AS mk
  FROM bds r LEFT JOIN team_leaders t ON t.tl_id = r.team_leader_id
  LEFT JOIN ca ON ca.bd_id = r.bd_id LEFT JOIN sa ON sa.bd_id = r.bd_id LEFT JOIN fa ON fa.bd_id = r.bd_id
  LEFT JOIN la ON la.bd_id = r.bd_id LEFT JOIN mc ON mc.bd_id = r.bd_id
  WHERE r.status = 'Active'),
k AS (
  SELECT *,
    CASE WHEN assigned = 0 THEN 0 ELSE contacted * 1.0 / assigned END AS pen,
    CASE WHEN fu = 0 THEN 0 ELSE done * 1.0 / fu END AS chase,
    CASE WHEN assigned = 0 THEN 0 ELSE sales * 1.0 / assigned END AS rcvr,
    least(100, (CASE WHEN zero * 10 > total THEN 20 ELSE 0 END)
             + (CASE WHEN total > 0 AND talk < greatest(1, conn) * 30 THEN 10 ELSE 0 END)
             + (CASE WHEN late > 2 THEN 10 ELSE 0 END)
             + (CASE WHEN fu - done > 3 THEN 15 ELSE 0 END)
             + (CASE WHEN sales * 10 > assigned AND conn > 0 AND talk < conn * 120 THEN 10 ELSE 0 END)
             + (CASE WHEN zero * 10 > total * 6 THEN 23 ELSE 0 END)) AS manip
  FROM base),
s AS (SELECT *, rcvr * 0.4 + chase * 0.25 + pen * 0.2 + (1 - manip / 100.0) * 0.15 AS score FROM k)
SELECT bd_id, name, tl, assigned, contacted,
       floor(pen * 100 * 10 + 0.5) / 10 AS penetration_pct, conn AS connected_calls,
       floor(talk / 3600.0 * 10 + 0.5) / 10 AS talktime_hours,
       floor(chase * 100 * 10 + 0.5) / 10 AS chase_pct, sales, ml AS monthly_leads, mk AS monthly_converted,
       CASE WHEN ml = 0 THEN 0 ELSE floor(mk * 100.0 / ml * 10 + 0.5) / 10 END AS monthly_cvr_pct,
       floor(rcvr * 100 * 10 + 0.5) / 10 AS rolling_cvr_pct, revenue,
       CAST(manip AS INTEGER) AS manipulation_score, floor(score * 100 + 0.5) / 100 AS bd_score,
       CASE WHEN manip > 80 THEN '⚠ Freeze' WHEN manip > 60 OR score < 0.4 THEN 'Reduce'
            WHEN score > 0.75 THEN 'Star' WHEN score < 0.65 THEN 'Watch' ELSE 'On track' END AS status,
       zero AS zero_sec_calls, total AS total_calls
FROM s
