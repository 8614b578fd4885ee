-- Per landed file: rows, distinct lines, re-landed rows, valid and rejected lines.
WITH l AS (
  SELECT min(feed_line_id) AS feed_line_id, source_file, line_no FROM payment_feed GROUP BY source_file, line_no
), t AS (
  SELECT f.feed_line_id, f.source_file, f.line_no,
         trim(f.client_id_raw) AS c, trim(f.group_id_raw) AS g, trim(f.event_id_raw) AS e,
         trim(f.amount_raw) AS a, trim(f.event_ts_raw) AS ts
  FROM payment_feed f JOIN l ON f.feed_line_id = l.feed_line_id
), v AS (
  SELECT t.*, CASE
    WHEN c IS NULL OR NOT regexp_full_match(c, '[0-9]{1,18}') THEN 'bad_client_id'
    WHEN g IS NULL OR g = '' THEN 'bad_group_id'
    WHEN NOT (e IS NULL OR e = '' OR regexp_full_match(e, '[0-9]{1,18}')) THEN 'bad_event_id'
    WHEN a IS NULL OR NOT regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_amount'
    WHEN ts IS NULL OR NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         OR try_strptime(replace(ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_event_ts'
  END AS reason
  FROM t
), s AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM v GROUP BY source_file
), n AS (SELECT source_file, count(*) AS landed FROM payment_feed GROUP BY source_file)
SELECT n.source_file, n.landed, s.lines, n.landed - s.lines AS relanded, s.valid, s.rejected
FROM n JOIN s ON n.source_file = s.source_file
