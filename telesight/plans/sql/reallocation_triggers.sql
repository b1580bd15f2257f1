-- Reps, teams and sources that should lose or gain leads, for 2026-06-11.
WITH uc AS (SELECT DISTINCT * FROM calls),
reached AS (SELECT DISTINCT lead_id FROM uc WHERE duration_seconds > 30 AND lead_id IS NOT NULL),
act AS (SELECT bd_id, team_leader_id FROM bds WHERE status = 'Active'),
u AS (SELECT a.bd_id, a.team_leader_id, count(l.lead_id) AS n,
             count(l.lead_id) FILTER (WHERE l.lead_id NOT IN (SELECT lead_id FROM reached)) AS un
      FROM act a JOIN leads l ON l.assigned_bd_id = a.bd_id GROUP BY 1, 2),
s AS (SELECT *, un * 1.0 / n AS share FROM u),
sold AS (SELECT DISTINCT bd_id FROM sale_orders WHERE status = 'Confirmed'
         AND CAST(sale_date AS DATE) BETWEEN DATE '2026-06-05' AND DATE '2026-06-11'),
rate AS (SELECT bd_id, count(*) FILTER (WHERE duration_seconds > 30) * 1.0 / count(*) AS r FROM uc GROUP BY bd_id)
SELECT 'rep_uncontacted' AS rule, bd_id AS entity, CAST(share AS DOUBLE) AS value FROM s WHERE share > 0.35
UNION ALL
SELECT 'rep_stalled', a.bd_id, CAST(coalesce(rate.r, 0) AS DOUBLE) FROM act a LEFT JOIN rate ON rate.bd_id = a.bd_id
WHERE a.bd_id NOT IN (SELECT bd_id FROM sold WHERE bd_id IS NOT NULL) AND coalesce(rate.r, 0) < 0.40
UNION ALL
SELECT 'team_overloaded', team_leader_id, CAST(count(*) AS DOUBLE) FROM s
WHERE team_leader_id IS NOT NULL AND share > 0.30 GROUP BY team_leader_id HAVING count(*) > 3
UNION ALL
SELECT 'source_waiting', source, CAST(count(*) AS DOUBLE) FROM leads
WHERE lead_id NOT IN (SELECT lead_id FROM reached) AND assigned_date < TIMESTAMP '2026-06-09 23:59:59'
GROUP BY source
