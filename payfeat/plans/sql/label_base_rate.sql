-- Per distinct snapshot date: training rows, positive labels and their share.
WITH d AS (
  SELECT DISTINCT target_date FROM snapshot_dates WHERE target_date IS NOT NULL
), p AS (
  SELECT * FROM payments
  WHERE client_id IS NOT NULL AND group_id IS NOT NULL AND event_ts IS NOT NULL
), h AS (
  SELECT DISTINCT p.client_id, d.target_date, p.group_id
  FROM p JOIN d ON p.event_ts > d.target_date - INTERVAL 180 DAY AND p.event_ts <= d.target_date
), f AS (
  SELECT DISTINCT p.client_id, d.target_date, p.group_id
  FROM p JOIN d ON p.event_ts > d.target_date AND p.event_ts <= d.target_date + INTERVAL 5 DAY
), t AS (
  SELECT h.target_date, count(*) AS rows, count(f.client_id) AS positives
  FROM h LEFT JOIN f
    ON h.client_id = f.client_id AND h.target_date = f.target_date AND h.group_id = f.group_id
  GROUP BY h.target_date
)
SELECT d.target_date, coalesce(t.rows, 0) AS rows, coalesce(t.positives, 0) AS positives,
       CASE WHEN coalesce(t.rows, 0) = 0 THEN NULL ELSE t.positives::DOUBLE / t.rows END AS rate
FROM d LEFT JOIN t ON d.target_date = t.target_date
