-- One-row executive summary over all orders and leads.
WITH uc AS (SELECT DISTINCT * FROM calls),
cfg AS (SELECT coalesce((SELECT TRY_CAST(trim(value) AS DOUBLE) FROM settings_sheet
                         WHERE trim(key) = 'revenue_target_mtd' ORDER BY line_no DESC LIMIT 1), 28000000) AS target),
o AS (SELECT CAST(coalesce(sum(gross_amount), 0) AS DOUBLE) AS gross,
             CAST(coalesce(sum(waiver_amount), 0) AS DOUBLE) AS waivers,
             CAST(coalesce(sum(net_amount) FILTER (WHERE status = 'Confirmed'), 0) AS DOUBLE) AS net,
             CAST(coalesce(sum(net_amount) FILTER (WHERE status = 'Refunded'), 0) AS DOUBLE) AS refunds,
             count(*) FILTER (WHERE status = 'Confirmed') AS sales
      FROM sale_orders),
l AS (SELECT count(*) AS assigned,
             count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM uc WHERE duration_seconds > 30)) AS contacted
      FROM leads),
s AS (SELECT count(*) AS stale FROM leads
      WHERE status IS NOT NULL AND status NOT IN ('Converted', 'Lost')
        AND (last_call_date IS NULL OR DATE '2026-06-11' - CAST(last_call_date AS DATE) > 15))
SELECT gross, waivers, net, refunds, target,
       CASE WHEN target = 0 THEN 0 ELSE sign(net / target * 100) * floor(abs(net / target * 100) * 10 + 0.5) / 10 END AS pct_of_target,
       target - net AS gap_to_target,
       sales AS total_mtd,
       CASE WHEN assigned = 0 THEN 0 ELSE floor(sales * 100.0 / assigned * 10 + 0.5) / 10 END AS overall_cvr_pct,
       CASE WHEN contacted = 0 THEN 0 ELSE floor(sales * 100.0 / contacted * 10 + 0.5) / 10 END AS real_cvr_pct,
       CAST(CASE WHEN sales = 0 THEN 0 ELSE floor(net / sales + 0.5) END AS BIGINT) AS avg_ticket,
       assigned, contacted, assigned - contacted AS uncontacted,
       CASE WHEN assigned = 0 THEN 0 ELSE floor((assigned - contacted) * 100.0 / assigned * 10 + 0.5) / 10 END AS uncontacted_pct,
       stale AS stale_15d_plus,
       CAST(floor((assigned - contacted) * (CASE WHEN contacted = 0 THEN 0 ELSE sales * 1.0 / contacted END) * 77900 + 0.5) AS BIGINT) AS revenue_at_risk,
       DATE '2026-06-11' AS as_of
FROM o, l, s, cfg
