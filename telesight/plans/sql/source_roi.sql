-- Per distinct (source, spend) of campaigns, joined to leads on source.
WITH uc AS (SELECT DISTINCT * FROM calls),
reached AS (SELECT DISTINCT lead_id FROM uc WHERE duration_seconds > 30),
camp AS (SELECT source, spend, count(*) AS k FROM campaigns GROUP BY source, spend),
ls AS (SELECT source, count(*) AS n, count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM reached)) AS c
       FROM leads GROUP BY source),
ss AS (SELECT l.source, count(*) AS sales, sum(o.net_amount) AS rev
       FROM sale_orders o JOIN leads l ON l.lead_id = o.lead_id WHERE o.status = 'Confirmed' GROUP BY l.source),
j AS (SELECT camp.source, CAST(camp.spend AS DOUBLE) AS spend, coalesce(ls.n, 0) * camp.k AS leads,
             coalesce(ls.c, 0) * camp.k AS contacted, coalesce(ss.sales, 0) AS sales,
             CAST(coalesce(ss.rev, 0) AS DOUBLE) AS revenue
      FROM camp LEFT JOIN ls ON ls.source = camp.source LEFT JOIN ss ON ss.source = camp.source),
r AS (SELECT *, CASE WHEN spend IS NULL OR spend = 0 THEN NULL ELSE (revenue - spend) / spend * 100 END AS roi FROM j)
SELECT source, spend, leads,
       CAST(CASE WHEN leads = 0 THEN 0 ELSE floor(coalesce(spend, 0) / leads + 0.5) END AS BIGINT) AS cpl,
       CASE WHEN leads = 0 THEN 0 ELSE floor(sales * 100.0 / leads * 10 + 0.5) / 10 END AS cvr_pct,
       CASE WHEN contacted = 0 THEN 0 ELSE floor(sales * 100.0 / contacted * 10 + 0.5) / 10 END AS real_cvr_pct,
       revenue,
       CAST(CASE WHEN sales = 0 THEN 0 ELSE floor(coalesce(spend, 0) / sales + 0.5) END AS BIGINT) AS cac,
       CAST(floor(roi + 0.5) AS BIGINT) AS roi_pct,
       CASE WHEN roi IS NULL OR roi > 400 THEN 'Increase' WHEN roi < 50 THEN 'Cut' ELSE 'Maintain' END AS recommendation
FROM r
