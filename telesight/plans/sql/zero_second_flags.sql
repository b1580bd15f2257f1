-- Rep names whose zero-second share of calls exceeds 30%.
WITH uc AS (SELECT DISTINCT * FROM calls),
g AS (SELECT b.name, count(*) AS n, count(*) FILTER (WHERE c.duration_seconds = 0) AS z
      FROM uc c JOIN bds b ON b.bd_id = c.bd_id GROUP BY b.name)
SELECT name, z * 100.0 / n AS zero_pct FROM g WHERE z * 100.0 / n > 30
