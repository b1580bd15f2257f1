-- Five-stage lead funnel with step rates.
WITH uc AS (SELECT DISTINCT * FROM calls),
c AS (SELECT 1 AS stage, 'Leads Assigned' AS label, (SELECT count(*) FROM leads) AS count
      UNION ALL SELECT 2, 'Contacted', (SELECT count(DISTINCT lead_id) FROM uc WHERE duration_seconds > 30)
      UNION ALL SELECT 3, 'Interested', (SELECT count(*) FROM leads WHERE status IN ('Interested', 'Proposal', 'Converted'))
      UNION ALL SELECT 4, 'Proposal', (SELECT count(*) FROM leads WHERE status IN ('Proposal', 'Converted'))
      UNION ALL SELECT 5, 'Converted', (SELECT count(*) FROM leads WHERE status = 'Converted')),
p AS (SELECT *, lag(count) OVER (ORDER BY stage) AS prev FROM c)
SELECT CAST(stage AS INTEGER) AS stage, label, CAST(count AS BIGINT) AS count,
       CASE WHEN stage = 1 THEN 100.0 WHEN prev = 0 THEN 0 ELSE floor(count * 100.0 / prev * 10 + 0.5) / 10 END AS of_previous
FROM p
