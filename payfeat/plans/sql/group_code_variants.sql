-- Each raw group code with its normalised form, rows and number of raw codes sharing the form.
WITH c AS (
  SELECT group_id, upper(trim(group_id)) AS normalized, count(*) AS rows
  FROM payments WHERE group_id IS NOT NULL GROUP BY group_id
)
SELECT group_id, normalized, rows, count(*) OVER (PARTITION BY normalized) AS variants FROM c
