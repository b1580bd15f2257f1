-- Active reps against their team and the top quartile, with a falling-conversion flag.
WITH uc AS (SELECT DISTINCT * FROM calls),
r AS (SELECT bd_id, team_leader_id FROM bds WHERE status = 'Active'),
ca AS (SELECT bd_id, count(*) FILTER (WHERE duration_seconds > 30) AS conn,
              sum(duration_seconds) FILTER (WHERE duration_seconds > 30) AS ctalk,
              count(DISTINCT lead_id) FILTER (WHERE duration_seconds > 30) AS reached FROM uc GROUP BY bd_id),
sa AS (SELECT bd_id, count(*) AS sales FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
b AS (SELECT r.bd_id, r.team_leader_id,
             CASE WHEN coalesce(ca.conn, 0) = 0 THEN NULL ELSE ca.ctalk * 1.0 / ca.conn END AS avg_call_sec,
             CASE WHEN coalesce(ca.reached, 0) = 0 THEN 0 ELSE coalesce(sa.sales, 0) * 1.0 / ca.reached END AS real_cvr
      FROM r LEFT JOIN ca ON ca.bd_id = r.bd_id LEFT JOIN sa ON sa.bd_id = r.bd_id),
q AS (SELECT avg(real_cvr) AS top FROM (SELECT real_cvr, row_number() OVER (ORDER BY real_cvr DESC, bd_id) AS k,
        count(*) OVER () AS n FROM b) WHERE k <= ceil(n / 4.0)),
win AS (SELECT 'recent' AS w, DATE '2026-05-15' AS a, DATE '2026-06-11' AS z UNION ALL SELECT 'prior', DATE '2026-04-17', DATE '2026-05-14'),
wo AS (SELECT w, bd_id, count(*) AS o FROM sale_orders, win WHERE status = 'Confirmed' AND CAST(sale_date AS DATE) BETWEEN a AND z GROUP BY 1, 2),
wr AS (SELECT w, bd_id, count(DISTINCT lead_id) AS rr FROM uc, win WHERE duration_seconds > 30 AND CAST(call_timestamp AS DATE) BETWEEN a AND z GROUP BY 1, 2),
wc AS (SELECT coalesce(wo.w, wr.w) AS w, coalesce(wo.bd_id, wr.bd_id) AS bd_id,
              CASE WHEN coalesce(wr.rr, 0) = 0 THEN 0 ELSE coalesce(wo.o, 0) * 1.0 / wr.rr END AS cvr
       FROM wo FULL JOIN wr ON wr.w = wo.w AND wr.bd_id = wo.bd_id)
SELECT b.bd_id, b.avg_call_sec,
       avg(b.avg_call_sec) OVER (PARTITION BY b.team_leader_id) AS team_avg_call_sec,
       b.real_cvr, avg(b.real_cvr) OVER (PARTITION BY b.team_leader_id) AS team_avg_cvr, q.top AS top_quartile_cvr,
       coalesce(p.cvr > 0 AND coalesce(n.cvr, 0) < 0.8 * p.cvr, false) AS cvr_falling
FROM b CROSS JOIN q LEFT JOIN wc p ON p.bd_id = b.bd_id AND p.w = 'prior' LEFT JOIN wc n ON n.bd_id = b.bd_id AND n.w = 'recent'
