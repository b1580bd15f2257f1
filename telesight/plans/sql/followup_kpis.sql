-- One-row follow-up discipline view for 2026-06-11.
WITH f AS (SELECT f.*, l.temperature FROM followups f LEFT JOIN leads l ON l.lead_id = f.lead_id)
SELECT count(*) FILTER (WHERE CAST(scheduled_date AS DATE) = DATE '2026-06-11') AS due_today,
       count(*) FILTER (WHERE CAST(scheduled_date AS DATE) = DATE '2026-06-11' AND status = 'Done') AS done_today,
       count(*) FILTER (WHERE status = 'Missed') AS overdue,
       coalesce(floor(avg(CAST(gap_hours AS DOUBLE)) / 24 * 10 + 0.5) / 10, 0) AS avg_fu_gap_days,
       CASE WHEN count(*) = 0 THEN 0 ELSE floor(count(*) FILTER (WHERE status = 'Done') * 100.0 / count(*) * 10 + 0.5) / 10 END AS chase_compliance_pct,
       count(*) FILTER (WHERE status = 'Missed' AND gap_hours > 24 AND temperature = 'Hot') AS hot_leads_missed
FROM f
