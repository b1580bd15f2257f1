-- Per active rep: rule-based faked-activity score with its signals.
WITH uc AS (SELECT DISTINCT * FROM calls),
ca AS (SELECT bd_id, count(*) AS total, count(*) FILTER (WHERE duration_seconds = 0) AS zero,
              count(*) FILTER (WHERE duration_seconds > 30) AS conn, coalesce(sum(duration_seconds), 0) AS talk,
              count(*) FILTER (WHERE hour(call_timestamp) = 23) AS late
       FROM uc GROUP BY bd_id),
fa AS (SELECT bd_id, count(*) FILTER (WHERE status = 'Missed') AS missed FROM followups GROUP BY bd_id),
b AS (SELECT r.bd_id, r.name, coalesce(total, 0) AS total, coalesce(zero, 0) AS zero, coalesce(conn, 0) AS conn,
             coalesce(talk, 0) AS talk, coalesce(late, 0) AS late, coalesce(missed, 0) AS missed
      FROM bds r LEFT JOIN ca ON ca.bd_id = r.bd_id LEFT JOIN fa ON fa.bd_id = r.bd_id WHERE r.status = 'Active'),
s AS (SELECT *, CASE WHEN total = 0 THEN 0 ELSE zero * 100.0 / total END AS zpct,
        (CASE WHEN zero * 10 > total THEN 20 ELSE 0 END) + (CASE WHEN late > 2 THEN 10 ELSE 0 END)
        + (CASE WHEN missed > 3 THEN 15 ELSE 0 END) + (CASE WHEN conn > 0 AND talk < conn * 30 THEN 10 ELSE 0 END)
        + (CASE WHEN zero * 10 > total * 6 THEN 33 ELSE 0 END) AS raw FROM b)
SELECT bd_id, name, CAST(least(100, raw) AS INTEGER) AS score, floor(zpct * 10 + 0.5) / 10 AS zero_sec_pct,
       CAST(CASE WHEN conn = 0 THEN 0 ELSE floor(talk * 1.0 / conn + 0.5) END AS BIGINT) AS avg_duration_sec,
       list_filter([CASE WHEN zero * 10 > total THEN 'zero-sec +20 (' || CAST(CAST(floor(zpct + 0.5) AS BIGINT) AS VARCHAR) || '%)' END,
                    CASE WHEN late > 2 THEN 'after-hrs +10 (' || CAST(late AS VARCHAR) || ')' END,
                    CASE WHEN missed > 3 THEN 'ghost-FU +15 (' || CAST(missed AS VARCHAR) || ')' END,
                    CASE WHEN conn > 0 AND talk < conn * 30 THEN 'avg-dur +10' END,
                    CASE WHEN zero * 10 > total * 6 THEN 'rapid-dial +15, CVR-inflate +10, extra +8' END],
                   lambda x: x IS NOT NULL) AS signals,
       CASE WHEN raw > 80 THEN 'Auto-escalate' WHEN raw > 60 THEN 'Flagged' WHEN raw > 20 THEN 'Watch' ELSE 'Clean' END AS status
FROM s
