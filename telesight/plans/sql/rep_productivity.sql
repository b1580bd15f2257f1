-- Per rep and day: working span, productive hours and the share of active reps calling.
WITH uc AS (SELECT DISTINCT * FROM calls WHERE bd_id IS NOT NULL),
d AS (SELECT bd_id, CAST(call_timestamp AS DATE) AS call_date, count(*) AS calls,
             epoch_us(max(call_timestamp) - min(call_timestamp)) / 3600000000.0 AS working_hours,
             coalesce(sum(duration_seconds) FILTER (WHERE duration_seconds > 30), 0) / 3600.0 AS productive_hours
      FROM uc GROUP BY 1, 2),
a AS (SELECT count(*) AS active FROM bds WHERE status = 'Active')
SELECT bd_id, call_date, calls, working_hours, productive_hours,
       CASE WHEN working_hours = 0 THEN NULL ELSE productive_hours / working_hours END AS utilisation,
       CASE WHEN working_hours = 0 THEN NULL ELSE calls / working_hours END AS calls_per_hour,
       CASE WHEN a.active = 0 THEN NULL ELSE count(*) OVER (PARTITION BY call_date) * 1.0 / a.active END AS active_share
FROM d, a
