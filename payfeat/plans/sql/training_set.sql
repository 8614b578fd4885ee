-- Training set: per client, snapshot and group with history in (T - 180 d, T], amount total,
-- payment count and recency, their ranks, scores 1 / (rank + 60) and a 5-day label.
WITH d AS (
  SELECT DISTINCT target_date FROM snapshot_dates WHERE target_date IS NOT NULL
), p AS (
  SELECT * FROM payments
  WHERE client_id IS NOT NULL AND group_id IS NOT NULL AND event_ts IS NOT NULL
), h AS (
  SELECT p.client_id, d.target_date, p.group_id,
         coalesce(sum(p.amount), 0) AS total_amount,
         count(p.event_id) AS payment_count,
         max(p.event_ts) AS last_payment_date
  FROM p JOIN d
    ON p.event_ts > d.target_date - INTERVAL 180 DAY AND p.event_ts <= d.target_date
  GROUP BY p.client_id, d.target_date, p.group_id
), f AS (
  SELECT DISTINCT p.client_id, d.target_date, p.group_id
  FROM p JOIN d
    ON p.event_ts > d.target_date AND p.event_ts <= d.target_date + INTERVAL 5 DAY
), r AS (
  SELECT h.*,
         (epoch_us(h.target_date) - epoch_us(h.last_payment_date)) // 86400000000 AS days_since_last
  FROM h
), k AS (
  SELECT r.*,
         rank() OVER (PARTITION BY client_id, target_date ORDER BY total_amount DESC) AS rank_sum,
         rank() OVER (PARTITION BY client_id, target_date ORDER BY payment_count DESC) AS rank_freq,
         rank() OVER (PARTITION BY client_id, target_date ORDER BY days_since_last ASC) AS rank_recency
  FROM r
)
SELECT k.group_id, k.total_amount, k.payment_count, k.last_payment_date, k.days_since_last,
       k.rank_sum, k.rank_freq, k.rank_recency,
       1.0::DOUBLE / (k.rank_sum + 60) AS sum_score,
       1.0::DOUBLE / (k.rank_freq + 60) AS freq_score,
       1.0::DOUBLE / (k.rank_recency + 60) AS recency_score,
       CASE WHEN f.client_id IS NULL THEN 0 ELSE 1 END AS target,
       k.client_id, k.target_date
FROM k LEFT JOIN f
  ON k.client_id = f.client_id AND k.target_date = f.target_date AND k.group_id = f.group_id
