-- Connected calls per rep and hour, 08 to 18.
WITH uc AS (SELECT DISTINCT * FROM calls WHERE duration_seconds > 30 AND bd_id IS NOT NULL)
SELECT bd_id,
  count(*) FILTER (WHERE hour(call_timestamp) = 8) AS h08, count(*) FILTER (WHERE hour(call_timestamp) = 9) AS h09,
  count(*) FILTER (WHERE hour(call_timestamp) = 10) AS h10, count(*) FILTER (WHERE hour(call_timestamp) = 11) AS h11,
  count(*) FILTER (WHERE hour(call_timestamp) = 12) AS h12, count(*) FILTER (WHERE hour(call_timestamp) = 13) AS h13,
  count(*) FILTER (WHERE hour(call_timestamp) = 14) AS h14, count(*) FILTER (WHERE hour(call_timestamp) = 15) AS h15,
  count(*) FILTER (WHERE hour(call_timestamp) = 16) AS h16, count(*) FILTER (WHERE hour(call_timestamp) = 17) AS h17,
  count(*) FILTER (WHERE hour(call_timestamp) = 18) AS h18
FROM uc GROUP BY bd_id
