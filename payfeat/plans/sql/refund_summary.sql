-- Per normalised group over the current log: payments, refunds, zero amounts, refunded total and share.
WITH d AS (SELECT DISTINCT * FROM payments), m AS (
  SELECT event_id, max(loaded_at) AS ml FROM d WHERE event_id IS NOT NULL GROUP BY event_id
), cur AS (
  SELECT d.* FROM d JOIN m ON d.event_id = m.event_id AND d.loaded_at = m.ml
  UNION ALL
  SELECT * FROM d WHERE event_id IS NULL
)
SELECT upper(trim(group_id)) AS group_code, count(*) AS payments,
       count(*) FILTER (WHERE amount < 0) AS refunds, count(*) FILTER (WHERE amount = 0) AS zero_amounts,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refund_total,
       (count(*) FILTER (WHERE amount < 0))::DOUBLE / count(*) AS refund_share
FROM cur WHERE group_id IS NOT NULL GROUP BY 1
