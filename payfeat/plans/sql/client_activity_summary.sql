-- Per client over the current log: events, total paid, refunds, groups, first and last payment.
WITH d AS (SELECT DISTINCT * FROM payments), m AS (
  SELECT event_id, max(loaded_at) AS ml FROM d WHERE event_id IS NOT NULL GROUP BY event_id
), cur AS (
  SELECT d.* FROM d JOIN m ON d.event_id = m.event_id AND d.loaded_at = m.ml
  UNION ALL
  SELECT * FROM d WHERE event_id IS NULL
)
SELECT client_id, count(*) AS events, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds, count(DISTINCT upper(trim(group_id))) AS groups,
       min(event_ts) AS first_payment, max(event_ts) AS last_payment
FROM cur WHERE client_id IS NOT NULL GROUP BY client_id
