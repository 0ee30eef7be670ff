-- Delay from a line's latest arrival before its batch's end to that end.
WITH lines AS (
  SELECT line_id, msg_id, CAST(regexp_extract(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([0-9]{1,15}) ms$', 1) AS BIGINT) AS batch_ms
  FROM scoring_log
  WHERE regexp_matches(regexp_replace(batch_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[0-9]{1,15} ms$')
),
met AS (
  SELECT line_id, batch_ms, max(epoch_us(arrived_at)) AS arrived_us
  FROM lines LEFT JOIN stream_messages m ON m.msg_id = lines.msg_id AND epoch_us(m.arrived_at) < batch_ms * 1000
  GROUP BY line_id, batch_ms
)
SELECT batch_ms, count(*) AS n_lines, count(*) FILTER (WHERE arrived_us IS NULL) AS n_unmatched,
       avg(batch_ms * 1000 - arrived_us) / 1e6 AS mean_delay_s, max(batch_ms * 1000 - arrived_us) / 1e6 AS max_delay_s
FROM met GROUP BY batch_ms
