-- Weekly conversion per source over the 13 Monday weeks ending with the week of 2026-06-11.
WITH buyers AS (SELECT DISTINCT lead_id FROM sale_orders WHERE status = 'Confirmed' AND lead_id IS NOT NULL),
w AS (SELECT source, CAST(date_trunc('week', assigned_date) AS DATE) AS week_start,
             count(*) AS leads, count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM buyers)) AS converted
      FROM leads WHERE assigned_date >= TIMESTAMP '2026-03-16' AND assigned_date < TIMESTAMP '2026-06-15'
      GROUP BY 1, 2),
c AS (SELECT *, converted * 1.0 / leads AS cvr FROM w),
p AS (SELECT a.*, b.cvr AS prev_cvr FROM c a LEFT JOIN c b
        ON b.source IS NOT DISTINCT FROM a.source AND b.week_start = a.week_start - 7)
SELECT source, week_start, leads, converted, CAST(cvr AS DOUBLE) AS cvr, CAST(prev_cvr AS DOUBLE) AS prev_cvr,
       coalesce(prev_cvr > 0 AND (prev_cvr - cvr) / prev_cvr > 0.20, false) AS drop_flag
FROM p
