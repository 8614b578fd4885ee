-- Accuracy, squared error and clipped log loss per model version and fold.
WITH s AS (
  SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM scored_rows
  WHERE probability IS NOT NULL AND prediction IS NOT NULL
)
SELECT model_version, fold, count(*) AS rows,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       avg((label - prediction) * (label - prediction))::DOUBLE AS mse,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM s GROUP BY model_version, fold
