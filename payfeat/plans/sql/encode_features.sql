-- Feature-matrix rows as model inputs: categoricals indexed by code-point order (null last),
-- missing numbers filled with the column minimum minus one.
WITH m AS (
  SELECT
    min(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) - 1 AS total_amount,
    min(CASE WHEN isnan(payment_count) THEN NULL ELSE payment_count END) - 1 AS payment_count,
    min(CASE WHEN isnan(days_since_last) THEN NULL ELSE days_since_last END) - 1 AS days_since_last,
    min(CASE WHEN isnan(rank_sum) THEN NULL ELSE rank_sum END) - 1 AS rank_sum,
    min(CASE WHEN isnan(noise_1) THEN NULL ELSE noise_1 END) - 1 AS noise_1,
    min(CASE WHEN isnan(noise_2) THEN NULL ELSE noise_2 END) - 1 AS noise_2,
    min(CASE WHEN isnan(noise_3) THEN NULL ELSE noise_3 END) - 1 AS noise_3,
    min(CASE WHEN isnan(noise_4) THEN NULL ELSE noise_4 END) - 1 AS noise_4
  FROM feature_matrix
), ch AS (
  SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS idx
  FROM (SELECT DISTINCT main_channel AS v FROM feature_matrix WHERE main_channel IS NOT NULL)
), sg AS (
  SELECT v, (row_number() OVER (ORDER BY v) - 1)::DOUBLE AS idx
  FROM (SELECT DISTINCT segment AS v FROM feature_matrix WHERE segment IS NOT NULL)
)
SELECT f.row_id,
  coalesce(CASE WHEN isnan(f.total_amount) THEN NULL ELSE f.total_amount END, m.total_amount) AS total_amount,
  coalesce(CASE WHEN isnan(f.payment_count) THEN NULL ELSE f.payment_count END, m.payment_count) AS payment_count,
  coalesce(CASE WHEN isnan(f.days_since_last) THEN NULL ELSE f.days_since_last END, m.days_since_last) AS days_since_last,
  coalesce(CASE WHEN isnan(f.rank_sum) THEN NULL ELSE f.rank_sum END, m.rank_sum) AS rank_sum,
  coalesce(CASE WHEN isnan(f.noise_1) THEN NULL ELSE f.noise_1 END, m.noise_1) AS noise_1,
  coalesce(CASE WHEN isnan(f.noise_2) THEN NULL ELSE f.noise_2 END, m.noise_2) AS noise_2,
  coalesce(CASE WHEN isnan(f.noise_3) THEN NULL ELSE f.noise_3 END, m.noise_3) AS noise_3,
  coalesce(CASE WHEN isnan(f.noise_4) THEN NULL ELSE f.noise_4 END, m.noise_4) AS noise_4,
  coalesce(ch.idx, (SELECT count(*) FROM ch)::DOUBLE) AS main_channel_index,
  coalesce(sg.idx, (SELECT count(*) FROM sg)::DOUBLE) AS segment_index,
  f.label
FROM feature_matrix f CROSS JOIN m
LEFT JOIN ch ON f.main_channel = ch.v
LEFT JOIN sg ON f.segment = sg.v
