-- The five active reps with the most confirmed revenue.
WITH s AS (SELECT bd_id, count(*) AS sales, sum(net_amount) AS rev FROM sale_orders WHERE status = 'Confirmed' GROUP BY bd_id),
r AS (SELECT b.bd_id, b.name, CAST(coalesce(s.rev, 0) AS DOUBLE) AS revenue, coalesce(s.sales, 0) AS sales
      FROM bds b LEFT JOIN s ON s.bd_id = b.bd_id WHERE b.status = 'Active'),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, bd_id) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, bd_id, name, revenue, sales FROM k WHERE rank <= 5
