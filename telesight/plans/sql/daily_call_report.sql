-- Rep-day call rows from 2026-05-28 on, with rep names.
WITH uc AS (SELECT DISTINCT * FROM calls),
d AS (SELECT bd_id, CAST(call_timestamp AS DATE) AS call_date, count(*) AS total_calls,
             count(*) FILTER (WHERE duration_seconds > 30) AS connected_calls,
             count(*) FILTER (WHERE duration_seconds = 0) AS zero_sec_calls,
             CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS talktime_seconds,
             count(DISTINCT lead_id) AS unique_leads_called
      FROM uc WHERE bd_id IS NOT NULL GROUP BY 1, 2)
SELECT d.bd_id, b.name AS bd_name, call_date, total_calls, connected_calls, zero_sec_calls, talktime_seconds,
       CAST(floor(talktime_seconds / 60.0 + 0.5) AS BIGINT) AS talktime_minutes, unique_leads_called,
       zero_sec_calls > total_calls / 2.0 AS zero_heavy
FROM d JOIN bds b ON b.bd_id = d.bd_id WHERE call_date >= DATE '2026-05-28'
