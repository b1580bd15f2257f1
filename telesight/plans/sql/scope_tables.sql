-- Rows kept per fact table for June 2026 to date (no rep, source or team filter).
SELECT 'leads' AS table_name, count(*) AS rows_kept FROM leads
  WHERE assigned_date >= TIMESTAMP '2026-06-01' AND assigned_date < TIMESTAMP '2026-06-12'
UNION ALL SELECT 'calls', count(DISTINCT call_id) FROM calls
  WHERE call_timestamp >= TIMESTAMP '2026-06-01' AND call_timestamp < TIMESTAMP '2026-06-12'
UNION ALL SELECT 'sale_orders', count(*) FROM sale_orders
  WHERE sale_date >= TIMESTAMP '2026-06-01' AND sale_date < TIMESTAMP '2026-06-12'
UNION ALL SELECT 'followups', count(*) FROM followups
  WHERE scheduled_date >= TIMESTAMP '2026-06-01' AND scheduled_date < TIMESTAMP '2026-06-12'
UNION ALL SELECT 'collections', count(*) FROM collections WHERE due_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-11'
