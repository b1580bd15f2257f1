-- One-row briefing over all orders, leads and follow-ups.
WITH uc AS (SELECT DISTINCT * FROM calls),
cfg AS (SELECT coalesce((SELECT TRY_CAST(trim(value) AS DOUBLE) FROM settings_sheet
                         WHERE trim(key) = 'revenue_target_mtd' ORDER BY line_no DESC LIMIT 1), 28000000) AS target),
o AS (SELECT CAST(coalesce(sum(gross_amount), 0) AS DOUBLE) AS gross,
             CAST(coalesce(sum(net_amount) FILTER (WHERE status = 'Confirmed'), 0) AS DOUBLE) AS net,
             count(*) FILTER (WHERE status = 'Confirmed') AS sales FROM sale_orders),
l AS (SELECT count(*) AS assigned,
             count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM uc WHERE duration_seconds > 30)) AS contacted FROM leads)
SELECT gross AS gross_revenue, net AS net_revenue, sales AS sales_count, target,
       CASE WHEN target = 0 THEN 0 ELSE floor(net / target * 100 * 10 + 0.5) / 10 END AS pct_of_target,
       assigned AS leads_assigned, contacted AS leads_contacted, assigned - contacted AS uncontacted,
       (SELECT count(*) FROM followups WHERE status = 'Missed') AS overdue_followups
FROM o, l, cfg
