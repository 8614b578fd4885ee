-- Each usable payment with its anchor (t - 5 d) and its group's statistics over [t - 180 d, t].
WITH p AS (
  SELECT row_number() OVER () AS rid, * FROM payments
  WHERE client_id IS NOT NULL AND group_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT a.event_id, a.client_id, a.group_id AS payment_group, a.event_ts AS payment_date,
       a.event_ts - INTERVAL 5 DAY AS payment_5_days_ago,
       sum(b.amount) AS total_6month, count(b.amount) AS count_6month,
       CASE WHEN count(b.amount) = 0 THEN NULL
            ELSE floor(sum(b.amount) * 100 / count(b.amount)) / 100 END AS avg_6month,
       min(b.amount) AS min_6month, max(b.amount) AS max_6month
FROM p a JOIN p b
  ON a.client_id = b.client_id AND a.group_id = b.group_id
 AND b.event_ts BETWEEN a.event_ts - INTERVAL 180 DAY AND a.event_ts
GROUP BY a.rid, a.event_id, a.client_id, a.group_id, a.event_ts
