-- The payment log as stored.
SELECT event_id, client_id, group_id, amount, event_ts, channel, purpose, loaded_at FROM payments
