-- Per (client, anchor, group) in the lagged window: sum, sum, mean, min and max of the statistics.
WITH a AS (
  SELECT DISTINCT client_id, payment_5_days_ago AS anchor FROM payment_profiles
  WHERE client_id IS NOT NULL AND payment_5_days_ago IS NOT NULL
)
SELECT a.client_id, a.anchor, p.payment_group,
       sum(p.total_6month) AS total, sum(p.count_6month) AS count,
       round(avg(p.avg_6month), 6) AS avg, min(p.min_6month) AS min, max(p.max_6month) AS max
FROM a JOIN payment_profiles p
  ON p.client_id = a.client_id
 AND p.payment_date BETWEEN a.anchor - INTERVAL 180 DAY AND a.anchor - INTERVAL 1 DAY
WHERE p.payment_group IS NOT NULL
GROUP BY a.client_id, a.anchor, p.payment_group
