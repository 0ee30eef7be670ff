-- Every log line with its parsed prediction and true label.
WITH subs AS (
  SELECT DISTINCT log_id, labeller, labelled_at, CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS v
  FROM hand_labels
),
kept AS (
  SELECT log_id, labeller, arg_max(v, labelled_at) AS label, max(labelled_at) AS labelled_at
  FROM subs WHERE v IS NOT NULL GROUP BY log_id, labeller
),
consensus AS (
  SELECT log_id, CAST(count(*) AS INTEGER) AS n_raters,
         CAST(count(*) FILTER (WHERE label = 1.0) AS INTEGER) AS n_positive,
         CASE WHEN 2 * count(*) FILTER (WHERE label = 1.0) > count(*) THEN 1.0::DOUBLE
              WHEN 2 * count(*) FILTER (WHERE label = 1.0) < count(*) THEN 0.0::DOUBLE END AS label
  FROM kept GROUP BY log_id
),
attached AS (
  SELECT p.log_id, p.model, p.batch_time, p.text, CASE WHEN regexp_matches(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS prediction,
         c.label, COALESCE(c.n_raters, 0) AS n_raters
  FROM prediction_log p LEFT JOIN consensus c ON p.log_id = c.log_id
),
scored AS (
  SELECT * FROM attached WHERE prediction IS NOT NULL AND label IS NOT NULL
)
SELECT log_id, model, batch_time, text, prediction, label, CAST(n_raters AS INTEGER) AS n_raters FROM attached
