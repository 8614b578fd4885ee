-- Every payment with a client, paired with each distinct snapshot whose (T - 180 d, T] holds it.
WITH d AS (SELECT DISTINCT target_date FROM snapshot_dates WHERE target_date IS NOT NULL)
SELECT p.client_id, d.target_date, p.group_id, p.event_id, p.amount, p.event_ts
FROM payments p JOIN d
  ON p.event_ts > d.target_date - INTERVAL 180 DAY AND p.event_ts <= d.target_date
WHERE p.client_id IS NOT NULL
