-- Dense ranks of each client's groups per anchor on five window statistics, null and zero left out.
WITH a AS (
  SELECT DISTINCT client_id, payment_5_days_ago AS anchor FROM payment_profiles
  WHERE client_id IS NOT NULL AND payment_5_days_ago IS NOT NULL
), s AS (
  SELECT a.client_id, a.anchor, p.payment_group,
         nullif(sum(p.total_6month), 0) AS total, nullif(sum(p.count_6month), 0) AS count,
         nullif(round(avg(p.avg_6month), 6), 0) AS avg, nullif(min(p.min_6month), 0) AS min,
         nullif(max(p.max_6month), 0) AS max
  FROM a JOIN payment_profiles p
    ON p.client_id = a.client_id
   AND p.payment_date BETWEEN a.anchor - INTERVAL 180 DAY AND a.anchor - INTERVAL 1 DAY
  WHERE p.payment_group IS NOT NULL
  GROUP BY a.client_id, a.anchor, p.payment_group
)
SELECT client_id, anchor, payment_group,
  CASE WHEN total IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY total DESC NULLS LAST) END AS total_rank,
  CASE WHEN count IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY count DESC NULLS LAST) END AS count_rank,
  CASE WHEN avg IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY avg DESC NULLS LAST) END AS avg_rank,
  CASE WHEN min IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY min DESC NULLS LAST) END AS min_rank,
  CASE WHEN max IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY max DESC NULLS LAST) END AS max_rank
FROM s
