-- Each row with a client, numbered per client by time, then the other columns.
SELECT *, row_number() OVER (
  PARTITION BY client_id
  ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST, loaded_at ASC NULLS LAST, group_id ASC NULLS LAST,
           amount ASC NULLS LAST, channel ASC NULLS LAST, purpose ASC NULLS LAST) AS seq
FROM payments WHERE client_id IS NOT NULL
