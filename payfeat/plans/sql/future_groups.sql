-- Distinct (client, snapshot, group) paid within (T, T + 5 d].
WITH d AS (SELECT DISTINCT target_date FROM snapshot_dates WHERE target_date IS NOT NULL)
SELECT DISTINCT p.client_id, d.target_date, p.group_id
FROM payments p JOIN d
  ON p.event_ts > d.target_date AND p.event_ts <= d.target_date + INTERVAL 5 DAY
WHERE p.client_id IS NOT NULL AND p.group_id IS NOT NULL
