-- Lagged group ranks merged back on (client, group, payment date), nulls matching: n rows sharing a key give n x n.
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
), k AS (
  SELECT client_id, anchor, payment_group,
    CASE WHEN total IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY total DESC NULLS LAST) END AS r1,
    CASE WHEN count IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY count DESC NULLS LAST) END AS r2,
    CASE WHEN avg IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY avg DESC NULLS LAST) END AS r3,
    CASE WHEN min IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY min DESC NULLS LAST) END AS r4,
    CASE WHEN max IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY client_id, anchor ORDER BY max DESC NULLS LAST) END AS r5
  FROM s
), ranked AS (
  SELECT d.*, k.r1 AS total_6month_rank, k.r2 AS count_6month_rank, k.r3 AS avg_6month_rank,
         k.r4 AS min_6month_rank, k.r5 AS max_6month_rank
  FROM payment_profiles d LEFT JOIN k
    ON d.client_id = k.client_id AND d.payment_5_days_ago = k.anchor AND d.payment_group = k.payment_group
)
SELECT d.*, r.total_6month_rank, r.count_6month_rank, r.avg_6month_rank, r.min_6month_rank, r.max_6month_rank
FROM payment_profiles d LEFT JOIN ranked r
  ON d.client_id IS NOT DISTINCT FROM r.client_id
 AND d.payment_group IS NOT DISTINCT FROM r.payment_group
 AND d.payment_date IS NOT DISTINCT FROM r.payment_date
