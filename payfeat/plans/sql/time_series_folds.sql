-- Position by (obs_time, row_id) and the expanding-window test fold of each row (5 folds).
WITH p AS (
  SELECT row_id, row_number() OVER (ORDER BY obs_time, row_id) - 1 AS position, count(*) OVER () AS n
  FROM feature_matrix
)
SELECT row_id, position,
  CASE WHEN position < n - 5 * (n // 6) THEN NULL
       ELSE ((position - (n - 5 * (n // 6))) // (n // 6))::INTEGER END AS test_fold
FROM p
