-- Missing values (null, or NaN in float columns) per feature-matrix column, columns with any only.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE obs_time IS NULL) AS obs_time,
    count(*) FILTER (WHERE client_id IS NULL) AS client_id,
    count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS total_amount,
    count(*) FILTER (WHERE payment_count IS NULL OR isnan(payment_count)) AS payment_count,
    count(*) FILTER (WHERE days_since_last IS NULL OR isnan(days_since_last)) AS days_since_last,
    count(*) FILTER (WHERE rank_sum IS NULL OR isnan(rank_sum)) AS rank_sum,
    count(*) FILTER (WHERE noise_1 IS NULL OR isnan(noise_1)) AS noise_1,
    count(*) FILTER (WHERE noise_2 IS NULL OR isnan(noise_2)) AS noise_2,
    count(*) FILTER (WHERE noise_3 IS NULL OR isnan(noise_3)) AS noise_3,
    count(*) FILTER (WHERE noise_4 IS NULL OR isnan(noise_4)) AS noise_4,
    count(*) FILTER (WHERE main_channel IS NULL) AS main_channel,
    count(*) FILTER (WHERE segment IS NULL) AS segment,
    count(*) FILTER (WHERE label IS NULL) AS label
  FROM feature_matrix
)
SELECT column_name, missing FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
