-- The 20 clients with the most distinct event ids and their share of all ids.
WITH e AS (
  SELECT client_id, count(DISTINCT event_id) AS events FROM payments
  WHERE client_id IS NOT NULL AND event_id IS NOT NULL GROUP BY client_id
), r AS (
  SELECT row_number() OVER (ORDER BY events DESC, client_id ASC) AS position, client_id, events FROM e
)
SELECT position::INTEGER AS position, client_id, events,
       events::DOUBLE / (SELECT count(DISTINCT event_id) FROM payments) AS share
FROM r WHERE position <= 20
