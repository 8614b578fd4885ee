-- total_amount cut into four equal-width right-closed bins over its range, labelled c0 .. c3.
WITH v AS (
  SELECT row_id, total_amount, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS x
  FROM feature_matrix
), r AS (SELECT min(x) AS lo, max(x) AS hi FROM v), e AS (SELECT lo, hi, (hi - lo) / 4.0 AS w FROM r)
SELECT row_id, total_amount,
  CASE WHEN x IS NULL THEN NULL
       WHEN hi = lo THEN 'c0'
       ELSE 'c' || ((x > lo + w)::INT + (x > lo + 2 * w)::INT + (x > lo + 3 * w)::INT)::VARCHAR END AS bin
FROM v, e
