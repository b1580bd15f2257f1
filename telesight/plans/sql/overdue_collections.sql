-- The ten oldest unpaid receivables with a known order and rep.
WITH c AS (
  SELECT c.collection_id, o.bd_id, b.name AS bd_name, CAST(c.amount_due AS DOUBLE) AS amount_due,
         CAST(c.amount_collected AS DOUBLE) AS amount_collected,
         CAST(c.amount_due - c.amount_collected AS DOUBLE) AS balance, c.due_date, c.status,
         CAST(DATE '2026-06-11' - c.due_date AS INTEGER) AS days_overdue
  FROM collections c JOIN sale_orders o ON o.order_id = c.order_id JOIN bds b ON b.bd_id = o.bd_id
  WHERE c.status IN ('Overdue', 'Defaulted', 'Partial')),
r AS (SELECT *, row_number() OVER (ORDER BY days_overdue DESC, collection_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, collection_id, bd_id, bd_name, amount_due, amount_collected, balance,
       due_date, status, days_overdue
FROM r WHERE rank <= 10
