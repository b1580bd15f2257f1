-- Row counts of the rebuilt rep-day call table and open-lead ageing table.
WITH uc AS (SELECT DISTINCT * FROM calls)
SELECT 'bd_daily_calls' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT bd_id, CAST(call_timestamp AS DATE) FROM uc WHERE bd_id IS NOT NULL)
UNION ALL SELECT 'uncalled_leads', count(*) FROM leads WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')
