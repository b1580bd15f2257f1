-- Per active rep: never-called and stale open leads, with an action.
WITH a AS (SELECT assigned_bd_id AS bd_id,
                  count(*) FILTER (WHERE last_call_date IS NULL) AS u,
                  count(*) FILTER (WHERE last_call_date IS NOT NULL AND DATE '2026-06-11' - CAST(last_call_date AS DATE) > 15) AS s
           FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost') GROUP BY 1)
SELECT r.bd_id, r.name AS bd, coalesce(a.u, 0) AS uncontacted, coalesce(a.s, 0) AS stale,
       coalesce(a.u, 0) + coalesce(a.s, 0) AS total,
       CASE WHEN coalesce(a.u, 0) + coalesce(a.s, 0) > 70 THEN 'Reduce leads'
            WHEN coalesce(a.u, 0) + coalesce(a.s, 0) > 30 THEN 'Monitor' ELSE 'Add leads' END AS action
FROM bds r LEFT JOIN a ON a.bd_id = r.bd_id WHERE r.status = 'Active'
