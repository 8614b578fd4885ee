-- Per distinct snapshot date: horizon end, end of data, whether the horizon is covered, times listed.
SELECT target_date, target_date + INTERVAL 5 DAY AS horizon_end,
       (SELECT max(event_ts) FROM payments) AS data_end,
       coalesce((SELECT max(event_ts) FROM payments) >= target_date + INTERVAL 5 DAY, false) AS complete,
       count(*) AS listed
FROM snapshot_dates WHERE target_date IS NOT NULL
GROUP BY target_date
