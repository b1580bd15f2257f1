-- Active reps: leads assigned in June 2026 and those that bought in June 2026.
WITH m AS (SELECT lead_id, assigned_bd_id FROM leads
           WHERE assigned_date >= TIMESTAMP '2026-06-01' AND assigned_date < TIMESTAMP '2026-07-01'),
b AS (SELECT DISTINCT lead_id FROM sale_orders WHERE status = 'Confirmed'
      AND sale_date >= TIMESTAMP '2026-06-01' AND sale_date < TIMESTAMP '2026-07-01'),
c AS (SELECT m.assigned_bd_id AS bd_id, count(DISTINCT m.lead_id) AS n, count(DISTINCT b.lead_id) AS k
      FROM m LEFT JOIN b ON b.lead_id = m.lead_id GROUP BY 1)
SELECT r.bd_id, coalesce(c.n, 0) AS monthly_leads, coalesce(c.k, 0) AS monthly_converted,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE floor(c.k * 100.0 / c.n * 10 + 0.5) / 10 END AS monthly_cvr_pct
FROM bds r LEFT JOIN c ON c.bd_id = r.bd_id WHERE r.status = 'Active'
