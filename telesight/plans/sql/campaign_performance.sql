-- Per campaign: leads, converted leads (any order), revenue of all their orders.
WITH o AS (SELECT lead_id, sum(net_amount) AS net FROM sale_orders WHERE lead_id IS NOT NULL GROUP BY lead_id),
p AS (SELECT l.campaign_id, count(*) AS leads, count(o.lead_id) AS converted, coalesce(sum(o.net), 0) AS revenue
      FROM leads l LEFT JOIN o ON o.lead_id = l.lead_id WHERE l.campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, c.source, CAST(c.spend AS DOUBLE) AS spend, coalesce(p.leads, 0) AS leads,
       coalesce(p.converted, 0) AS converted,
       CASE WHEN coalesce(p.leads, 0) = 0 THEN NULL ELSE CAST(c.spend AS DOUBLE) / p.leads END AS cost_per_lead,
       CASE WHEN coalesce(p.leads, 0) = 0 THEN NULL ELSE floor(p.converted * 100.0 / p.leads * 10 + 0.5) / 10 END AS cvr_pct,
       CAST(coalesce(p.revenue, 0) AS DOUBLE) AS revenue
FROM campaigns c LEFT JOIN p ON p.campaign_id = c.campaign_id
