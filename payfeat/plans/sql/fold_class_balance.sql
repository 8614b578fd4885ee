-- Per expanding-window fold (5 folds by obs_time, row_id): class balance of training and test rows.
WITH p AS (
  SELECT obs_time, label, row_number() OVER (ORDER BY obs_time, row_id) - 1 AS position, count(*) OVER () AS n
  FROM feature_matrix
), f AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) v(fold)), b AS (
  SELECT f.fold, (SELECT max(n) FROM p) - (5 - f.fold) * ((SELECT max(n) FROM p) // 6) AS start,
         (SELECT max(n) FROM p) // 6 AS s
  FROM f
)
SELECT b.fold::INTEGER AS fold,
  (SELECT count(*) FROM p WHERE position < b.start) AS train_rows,
  (SELECT coalesce(sum(label), 0) FROM p WHERE position < b.start) AS train_positives,
  (SELECT count(*) FROM p WHERE position >= b.start AND position < b.start + b.s) AS test_rows,
  (SELECT coalesce(sum(label), 0) FROM p WHERE position >= b.start AND position < b.start + b.s) AS test_positives,
  (SELECT min(obs_time) FROM p WHERE position >= b.start AND position < b.start + b.s) AS first_test_time,
  (SELECT max(obs_time) FROM p WHERE position >= b.start AND position < b.start + b.s) AS last_test_time,
  (SELECT count(DISTINCT label) FROM p WHERE position < b.start) = 2
    AND (SELECT count(DISTINCT label) FROM p WHERE position >= b.start AND position < b.start + b.s) = 2 AS scorable
FROM b
