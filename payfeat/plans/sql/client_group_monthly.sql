-- Per client, normalised group and month over the current log: payments, total, refunds.
WITH d AS (SELECT DISTINCT * FROM payments), m AS (
  SELECT event_id, max(loaded_at) AS ml FROM d WHERE event_id IS NOT NULL GROUP BY event_id
), cur AS (
  SELECT d.* FROM d JOIN m ON d.event_id = m.event_id AND d.loaded_at = m.ml
  UNION ALL
  SELECT * FROM d WHERE event_id IS NULL
)
SELECT client_id, upper(trim(group_id)) AS group_code, date_trunc('month', event_ts)::TIMESTAMP AS month,
       count(*) AS payments, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM cur WHERE client_id IS NOT NULL AND group_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2, 3
