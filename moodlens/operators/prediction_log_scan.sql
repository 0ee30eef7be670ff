-- Parsed prediction-log lines: batch stamp, prediction and validity.
WITH p AS (
  SELECT log_id, model, CASE WHEN regexp_matches(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[0-9]+ ms$') THEN TRY_CAST(regexp_extract(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]+) ms$', 1) AS BIGINT) END AS batch_ms, text, CASE WHEN regexp_matches(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS prediction
  FROM prediction_log
)
SELECT log_id, model, batch_ms, timezone('UTC', epoch_ms(batch_ms)) AS batch_ts, text, prediction,
       (batch_ms IS NOT NULL AND prediction IS NOT NULL) AS valid
FROM p
