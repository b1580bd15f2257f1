-- The 20 longest-missed follow-ups with a known rep and lead.
WITH c AS (
  SELECT f.followup_id, f.lead_id, b.name AS bd, f.scheduled_date, f.gap_hours, l.temperature
  FROM followups f JOIN bds b ON b.bd_id = f.bd_id JOIN leads l ON l.lead_id = f.lead_id
  WHERE f.status = 'Missed'),
r AS (SELECT *, row_number() OVER (ORDER BY gap_hours DESC NULLS FIRST, followup_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, followup_id, lead_id, bd, scheduled_date,
       coalesce(floor(CAST(gap_hours AS DOUBLE) / 24 * 10 + 0.5) / 10, 0) AS days_overdue, temperature,
       CAST(floor(77900 * CASE temperature WHEN 'Hot' THEN 0.184 WHEN 'Warm' THEN 0.092 ELSE 0.031 END + 0.5) AS BIGINT) AS revenue_at_risk
FROM r WHERE rank <= 20
