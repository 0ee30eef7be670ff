-- Prediction-log lines whose batch stamp or prediction cannot be parsed.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[0-9]+ ms$') THEN TRY_CAST(regexp_extract(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]+) ms$', 1) AS BIGINT) END AS batch_ms, CASE WHEN regexp_matches(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS parsed FROM prediction_log
)
SELECT log_id, model, source_file, batch_time, text, prediction,
       CASE WHEN batch_ms IS NULL THEN 'batch_time' ELSE 'prediction' END AS failing_field,
       CASE WHEN batch_ms IS NULL THEN batch_time ELSE prediction END AS failing_value
FROM p WHERE batch_ms IS NULL OR parsed IS NULL
