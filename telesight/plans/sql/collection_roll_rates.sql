WITH sundays AS (
  SELECT CAST(d AS DATE) AS day
  FROM range((SELECT min(snapshot_date) FROM collection_snapshots)::TIMESTAMP, TIMESTAMP '2026-06-12', INTERVAL 1 DAY) r(d)
  WHERE dayofweek(d) = 0
), standing AS (
  SELECT s.day, c.collection_id, arg_max(struct_pack(due := c.due_date, status := c.status), c.snapshot_date) AS r
  FROM sundays s JOIN collection_snapshots c ON c.snapshot_date <= s.day
  GROUP BY ALL
), bucketed AS (
  SELECT day, collection_id, CASE
    WHEN r.status = 'Paid' THEN 'paid' WHEN r.status = 'Defaulted' THEN 'defaulted'
    WHEN day - r.due <= 0 THEN 'current' WHEN day - r.due <= 7 THEN '1-7' WHEN day - r.due <= 30 THEN '8-30' ELSE '30+' END AS bucket
  FROM standing
)
SELECT b.day AS week_end, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS receivables,
  count(*) / sum(count(*)) OVER (PARTITION BY b.day, a.bucket) AS share
FROM bucketed a JOIN bucketed b ON a.collection_id = b.collection_id AND b.day = a.day + 7
WHERE a.bucket <> 'paid'
GROUP BY b.day, a.bucket, b.bucket
