WITH l AS (
  SELECT coalesce(source, '<null>') AS source, CAST(date_trunc('month', assigned_date) AS DATE) AS month, lead_id, assigned_date
  FROM leads WHERE assigned_date IS NOT NULL
), n AS (
  SELECT source, month, count(*) AS leads FROM l GROUP BY ALL
), c AS (
  SELECT source, CAST(date_trunc('month', start_date) AS DATE) AS month, sum(coalesce(spend, 0)) AS spend
  FROM campaigns WHERE start_date IS NOT NULL GROUP BY ALL
), o AS (
  SELECT l.source, l.month,
    sum(net_amount) FILTER (sale_date <= assigned_date + INTERVAL 30 DAY) AS r30,
    sum(net_amount) FILTER (sale_date <= assigned_date + INTERVAL 60 DAY) AS r60,
    sum(net_amount) FILTER (sale_date <= assigned_date + INTERVAL 90 DAY) AS r90
  FROM l JOIN sale_orders s USING (lead_id) WHERE s.status = 'Confirmed' AND sale_date >= assigned_date GROUP BY ALL
), j AS (
  SELECT source, month, coalesce(leads, 0) AS leads, CAST(coalesce(spend, 0) AS DOUBLE) AS spend,
    CASE WHEN last_day(month) + 30 <= DATE '2026-06-11' THEN CAST(coalesce(r30, 0) AS DOUBLE) END AS revenue_30,
    CASE WHEN last_day(month) + 60 <= DATE '2026-06-11' THEN CAST(coalesce(r60, 0) AS DOUBLE) END AS revenue_60,
    CASE WHEN last_day(month) + 90 <= DATE '2026-06-11' THEN CAST(coalesce(r90, 0) AS DOUBLE) END AS revenue_90
  FROM n FULL JOIN c USING (source, month) LEFT JOIN o USING (source, month)
)
SELECT nullif(source, '<null>') AS source, month, leads, spend, revenue_30, revenue_60, revenue_90,
  CAST(floor((revenue_30 - spend) / nullif(spend, 0) * 100 + 0.5) AS BIGINT) AS roi_30_pct,
  CAST(floor((revenue_60 - spend) / nullif(spend, 0) * 100 + 0.5) AS BIGINT) AS roi_60_pct,
  CAST(floor((revenue_90 - spend) / nullif(spend, 0) * 100 + 0.5) AS BIGINT) AS roi_90_pct
FROM j
