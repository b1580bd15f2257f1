-- Per lead: calls and the first confirmed sale.
WITH uc AS (SELECT DISTINCT * FROM calls),
c AS (SELECT lead_id, min(call_timestamp) AS first_call, max(call_timestamp) AS last_call, count(DISTINCT call_id) AS n
      FROM uc GROUP BY lead_id),
s AS (SELECT lead_id, min(sale_date) AS sale_date, CAST(sum(net_amount) AS DOUBLE) AS amount
      FROM sale_orders WHERE status = 'Confirmed' GROUP BY lead_id)
SELECT l.lead_id, c.first_call, c.last_call, coalesce(c.n, 0) AS call_count, s.sale_date, s.amount
FROM leads l LEFT JOIN c ON c.lead_id = l.lead_id LEFT JOIN s ON s.lead_id = l.lead_id
