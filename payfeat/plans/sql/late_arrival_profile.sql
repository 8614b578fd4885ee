-- Per distinct snapshot date: history rows, rows loaded after T, their share, longest delay.
WITH d AS (
  SELECT DISTINCT target_date FROM snapshot_dates WHERE target_date IS NOT NULL
), h AS (
  SELECT d.target_date, p.event_ts, p.loaded_at
  FROM payments p JOIN d
    ON p.event_ts > d.target_date - INTERVAL 180 DAY AND p.event_ts <= d.target_date
  WHERE p.client_id IS NOT NULL AND p.group_id IS NOT NULL
), t AS (
  SELECT target_date, count(*) AS history_rows,
         count(*) FILTER (WHERE loaded_at > target_date) AS late_rows,
         max((epoch_us(loaded_at) - epoch_us(event_ts)) // 86400000000)
           FILTER (WHERE loaded_at > target_date) AS max_delay_days
  FROM h GROUP BY target_date
)
SELECT d.target_date, coalesce(t.history_rows, 0) AS history_rows, coalesce(t.late_rows, 0) AS late_rows,
       CASE WHEN coalesce(t.history_rows, 0) = 0 THEN NULL ELSE t.late_rows::DOUBLE / t.history_rows END AS late_share,
       t.max_delay_days
FROM d LEFT JOIN t ON d.target_date = t.target_date
