-- Messages scored in the same batch by several models with different classes.
WITH p AS (
  SELECT model, batch_time, text, CASE WHEN regexp_matches(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS prediction FROM prediction_log
  WHERE batch_time IS NOT NULL AND text IS NOT NULL
),
g AS (
  SELECT batch_time, text,
    CASE WHEN min(prediction) FILTER (WHERE model = 'lr') = max(prediction) FILTER (WHERE model = 'lr') THEN min(prediction) FILTER (WHERE model = 'lr') END AS prediction_lr,
    CASE WHEN min(prediction) FILTER (WHERE model = 'rf') = max(prediction) FILTER (WHERE model = 'rf') THEN min(prediction) FILTER (WHERE model = 'rf') END AS prediction_rf,
    CASE WHEN min(prediction) FILTER (WHERE model = 'svc') = max(prediction) FILTER (WHERE model = 'svc') THEN min(prediction) FILTER (WHERE model = 'svc') END AS prediction_svc
  FROM p WHERE prediction IS NOT NULL GROUP BY batch_time, text
)
SELECT * FROM g
WHERE (CAST(prediction_lr IS NOT NULL AS INT) + CAST(prediction_rf IS NOT NULL AS INT) + CAST(prediction_svc IS NOT NULL AS INT)) >= 2
  AND least(prediction_lr, prediction_rf, prediction_svc) <> greatest(prediction_lr, prediction_rf, prediction_svc)
