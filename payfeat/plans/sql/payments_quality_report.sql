-- Data-quality figures of the payment log, one (metric, value) row each.
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT 'rows' AS metric, count(*) AS value FROM payments
UNION ALL SELECT 'null_event_id', count(*) FILTER (WHERE event_id IS NULL) FROM payments
UNION ALL SELECT 'null_client_id', count(*) FILTER (WHERE client_id IS NULL) FROM payments
UNION ALL SELECT 'null_group_id', count(*) FILTER (WHERE group_id IS NULL) FROM payments
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM payments
UNION ALL SELECT 'null_event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM payments
UNION ALL SELECT 'null_channel', count(*) FILTER (WHERE channel IS NULL) FROM payments
UNION ALL SELECT 'null_purpose', count(*) FILTER (WHERE purpose IS NULL) FROM payments
UNION ALL SELECT 'null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM payments
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM payments) - (SELECT count(*) FROM d)
UNION ALL SELECT 'resent_event_ids', count(*) FROM (
  SELECT event_id FROM d WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2)
UNION ALL SELECT 'late_rows', count(*) FILTER (
  WHERE event_ts IS NOT NULL AND loaded_at IS NOT NULL AND loaded_at > event_ts + INTERVAL 7 DAY) FROM payments
UNION ALL SELECT 'zero_amounts', count(*) FILTER (WHERE amount = 0) FROM payments
UNION ALL SELECT 'negative_amounts', count(*) FILTER (WHERE amount < 0) FROM payments
UNION ALL SELECT 'group_variants', count(DISTINCT group_id) - count(DISTINCT upper(trim(group_id))) FROM payments
