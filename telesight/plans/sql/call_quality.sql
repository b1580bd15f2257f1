-- Per rep: weighted review score, four-week trend and weakest rubric dimension.
WITH uc AS (SELECT DISTINCT * FROM calls WHERE bd_id IS NOT NULL),
s AS (SELECT c.bd_id, CAST(c.call_timestamp AS DATE) AS d, x.*,
             0.10 * opening + 0.20 * discovery + 0.20 * pitch + 0.25 * objections + 0.15 * closing + 0.10 * crm_accuracy AS w
      FROM call_scores x JOIN uc c ON c.call_id = x.call_id),
g AS (SELECT bd_id, count(*) AS reviewed, avg(w) AS mean_score,
             avg(w) FILTER (WHERE d BETWEEN DATE '2026-05-15' AND DATE '2026-06-11') AS recent_mean,
             avg(w) FILTER (WHERE d BETWEEN DATE '2026-04-17' AND DATE '2026-05-14') AS prior_mean,
             avg(opening) AS m1, avg(discovery) AS m2, avg(pitch) AS m3, avg(objections) AS m4, avg(closing) AS m5,
             avg(crm_accuracy) AS m6
      FROM s GROUP BY bd_id),
u AS (SELECT bd_id, dim, m, i FROM g, LATERAL (VALUES ('opening', m1, 1), ('discovery', m2, 2), ('pitch', m3, 3),
        ('objections', m4, 4), ('closing', m5, 5), ('crm_accuracy', m6, 6)) t(dim, m, i) WHERE m IS NOT NULL),
wk AS (SELECT bd_id, arg_min(dim, (m, i)) AS weakest FROM u GROUP BY bd_id)
SELECT g.bd_id, reviewed, mean_score, recent_mean, prior_mean, recent_mean - prior_mean AS trend, wk.weakest AS weakest_dimension
FROM g LEFT JOIN wk ON wk.bd_id = g.bd_id
