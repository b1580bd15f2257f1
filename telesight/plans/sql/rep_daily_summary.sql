-- Per rep and day over calls to known leads.
WITH uc AS (SELECT DISTINCT * FROM calls)
SELECT bd_id, CAST(call_timestamp AS DATE) AS call_date, count(*) AS calls,
       count(*) FILTER (WHERE duration_seconds > 30) AS connected_calls,
       coalesce(sum(duration_seconds), 0) / 3600.0 AS talk_hours
FROM uc WHERE bd_id IS NOT NULL AND lead_id IN (SELECT lead_id FROM leads) GROUP BY 1, 2
