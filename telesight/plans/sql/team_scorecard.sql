-- Per team leader of active reps; unknown leaders form one 'Unassigned' group, last.
WITH uc AS (SELECT DISTINCT * FROM calls),
ca AS (SELECT bd_id, count(*) AS total, count(*) FILTER (WHERE duration_seconds = 0) AS zero,
              count(DISTINCT lead_id) FILTER (WHERE duration_seconds > 30) AS contacted FROM uc GROUP BY bd_id),
sa AS (SELECT bd_id, count(*) AS sales, sum(net_amount) AS rev FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
fa AS (SELECT bd_id, count(*) AS fu, count(*) FILTER (WHERE status = 'Done') AS done FROM followups GROUP BY bd_id),
la AS (SELECT assigned_bd_id AS bd_id, count(*) AS assigned FROM leads GROUP BY 1),
reps AS (SELECT t.tl_id, coalesce(t.name, 'Unassigned') AS tl_name, coalesce(la.assigned, 0) AS assigned,
                coalesce(ca.contacted, 0) AS contacted, coalesce(sa.sales, 0) AS sales, coalesce(sa.rev, 0) AS rev,
                coalesce(fa.fu, 0) AS fu, coalesce(fa.done, 0) AS done, coalesce(ca.zero, 0) AS zero,
                coalesce(ca.total, 0) AS total
         FROM bds r LEFT JOIN team_leaders t ON t.tl_id = r.team_leader_id
         LEFT JOIN ca ON ca.bd_id = r.bd_id LEFT JOIN sa ON sa.bd_id = r.bd_id
         LEFT JOIN fa ON fa.bd_id = r.bd_id LEFT JOIN la ON la.bd_id = r.bd_id
         WHERE r.status = 'Active'),
g AS (SELECT tl_id, tl_name, count(*) AS bd_count, sum(assigned) AS leads, sum(contacted) AS contacted,
             sum(sales) AS sales, CAST(sum(rev) AS DOUBLE) AS revenue, sum(fu) AS fu, sum(done) AS done,
             sum(zero) AS zero, sum(total) AS total
      FROM reps GROUP BY tl_id, tl_name),
k AS (SELECT *, CASE WHEN leads = 0 THEN 0 ELSE contacted * 1.0 / leads END AS pen,
             CASE WHEN fu = 0 THEN 0 ELSE done * 1.0 / fu END AS chase,
             CASE WHEN contacted = 0 THEN 0 ELSE sales * 1.0 / contacted END AS real,
             CASE WHEN total = 0 THEN 0 ELSE zero * 100.0 / total END AS zpct FROM g)
SELECT CAST(row_number() OVER (ORDER BY tl_id IS NULL, revenue DESC, tl_id) AS INTEGER) AS position,
       tl_id, tl_name, bd_count, CAST(leads AS BIGINT) AS leads,
       floor(pen * 100 * 10 + 0.5) / 10 AS penetration_pct,
       CASE WHEN leads = 0 THEN 0 ELSE floor(sales * 100.0 / leads * 10 + 0.5) / 10 END AS team_cvr_pct,
       floor(real * 100 * 10 + 0.5) / 10 AS real_cvr_pct, revenue,
       floor(chase * 100 * 10 + 0.5) / 10 AS chase_pct,
       CAST(floor(greatest(0, least(100, 40 * pen + 30 * chase + 1.5 * least(real * 100, 20) - 0.5 * zpct)) + 0.5) AS INTEGER) AS coaching_score
FROM k
