-- Current log: distinct rows; per event id the latest loaded version; rows without an id kept once.
WITH d AS (SELECT DISTINCT * FROM payments), m AS (
  SELECT event_id, max(loaded_at) AS ml FROM d WHERE event_id IS NOT NULL GROUP BY event_id
), cur AS (
  SELECT d.* FROM d JOIN m ON d.event_id = m.event_id AND d.loaded_at = m.ml
  UNION ALL
  SELECT * FROM d WHERE event_id IS NULL
)
SELECT event_id, client_id, group_id, amount, event_ts, channel, purpose, loaded_at FROM cur
