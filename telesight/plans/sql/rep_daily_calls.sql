-- Per rep and day over the call log, one row per call id.
WITH uc AS (SELECT DISTINCT * FROM calls)
SELECT bd_id, CAST(call_timestamp AS DATE) AS call_date,
       count(*) AS total_calls,
       count(*) FILTER (WHERE duration_seconds > 30) AS connected_calls,
       count(*) FILTER (WHERE duration_seconds = 0) AS zero_sec_calls,
       CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS talktime_seconds,
       count(DISTINCT lead_id) AS unique_leads_called
FROM uc WHERE bd_id IS NOT NULL
GROUP BY 1, 2
