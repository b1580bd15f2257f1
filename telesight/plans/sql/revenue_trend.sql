-- The seven latest days with confirmed sales.
WITH cfg AS (SELECT coalesce((SELECT TRY_CAST(trim(value) AS DOUBLE) FROM settings_sheet
                              WHERE trim(key) = 'revenue_target_mtd' ORDER BY line_no DESC LIMIT 1), 28000000) AS target),
d AS (SELECT CAST(sale_date AS DATE) AS day, CAST(sum(net_amount) AS DOUBLE) AS revenue
      FROM sale_orders WHERE status = 'Confirmed' GROUP BY 1 ORDER BY 1 DESC LIMIT 7)
SELECT day, revenue, target / 30 AS daily_target FROM d, cfg
