-- Pending and missed follow-ups with days overdue and value at risk.
SELECT f.followup_id, f.lead_id, f.bd_id, b.name AS bd_name, f.status, f.scheduled_date,
       CAST(DATE '2026-06-11' - CAST(f.scheduled_date AS DATE) AS INTEGER) AS days_overdue, l.temperature,
       CAST(floor(77900 * CASE l.temperature WHEN 'Hot' THEN 0.184 WHEN 'Warm' THEN 0.092 ELSE 0.031 END + 0.5) AS BIGINT) AS revenue_at_risk
FROM followups f LEFT JOIN leads l ON l.lead_id = f.lead_id LEFT JOIN bds b ON b.bd_id = f.bd_id
WHERE f.status IN ('Pending', 'Missed')
