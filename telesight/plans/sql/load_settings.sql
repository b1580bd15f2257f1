-- Seeded settings overridden by the sheet, last line winning per trimmed key.
WITH sheet AS (SELECT trim(key) AS key, trim(value) AS value, line_no FROM settings_sheet WHERE trim(key) <> ''),
seed AS (SELECT * FROM (VALUES ('revenue_target_mtd', '28000000', 0), ('current_date', '2026-06-11', 0),
                               ('month_days', '30', 0), ('historical_collection_rate', '0.84', 0)) t(key, value, line_no)),
allrows AS (SELECT * FROM sheet UNION ALL SELECT * FROM seed)
SELECT key, arg_max(value, line_no) AS value, CAST(max(line_no) AS INTEGER) AS line_no FROM allrows GROUP BY key
