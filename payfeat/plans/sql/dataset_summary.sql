-- Rows, distinct clients, distinct event ids and columns of the payment log.
SELECT count(*) AS rows, count(DISTINCT client_id) AS clients, count(DISTINCT event_id) AS events, 8 AS columns
FROM payments
