-- Per model version: fold count, mean / min / max fold AUC (null if a fold is undefined), rank by mean.
WITH s AS (SELECT * FROM scored_rows WHERE probability IS NOT NULL),
g AS (SELECT model_version, fold, count(*) AS rows, sum(label) AS positives FROM s GROUP BY model_version, fold),
w AS (
  SELECT p.model_version, p.fold,
         sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s n ON p.model_version = n.model_version AND p.fold = n.fold AND p.label = 1 AND n.label = 0
  GROUP BY p.model_version, p.fold
), a AS (
  SELECT g.model_version, g.fold, g.rows, g.positives,
         CASE WHEN g.positives = 0 OR g.positives = g.rows THEN NULL
              ELSE w.wins::DOUBLE / (g.positives * (g.rows - g.positives)) END AS auc
  FROM g LEFT JOIN w ON g.model_version = w.model_version AND g.fold = w.fold
), m AS (
  SELECT model_version, count(*) AS folds,
         CASE WHEN count(*) FILTER (WHERE auc IS NULL) > 0 THEN NULL ELSE avg(auc) END AS mean_auc,
         CASE WHEN count(*) FILTER (WHERE auc IS NULL) > 0 THEN NULL ELSE min(auc) END AS min_auc,
         CASE WHEN count(*) FILTER (WHERE auc IS NULL) > 0 THEN NULL ELSE max(auc) END AS max_auc
  FROM a GROUP BY model_version
)
SELECT m.*, CASE WHEN mean_auc IS NULL THEN NULL
                 ELSE 1 + (SELECT count(*) FROM m m2 WHERE m2.mean_auc > m.mean_auc) END AS model_rank
FROM m
