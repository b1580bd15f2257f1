-- Gross, waivers, refunds and net with quality alerts.
WITH a AS (SELECT CAST(coalesce(sum(gross_amount), 0) AS DOUBLE) AS gross,
                  CAST(coalesce(sum(waiver_amount), 0) AS DOUBLE) AS waivers,
                  CAST(coalesce(sum(net_amount) FILTER (WHERE status = 'Refunded'), 0) AS DOUBLE) AS refunds
           FROM sale_orders)
SELECT gross, waivers, refunds, gross - waivers - refunds AS net,
       CASE WHEN gross = 0 THEN 0 ELSE (waivers + refunds) / gross END AS gap,
       waivers > gross * 0.05 AS waiver_alert,
       CASE WHEN gross = 0 THEN 0 ELSE (waivers + refunds) / gross END > 0.15 AS gap_alert
FROM a
