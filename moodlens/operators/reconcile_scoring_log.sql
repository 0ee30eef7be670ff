-- Messages whose log lines do not match their feed rows one to one.
WITH fed AS (
  SELECT msg_id, CAST((epoch_us(arrived_at) // 120000000) * 120000 + 120000 AS VARCHAR) || ' ms' AS stamp, count(*) AS n
  FROM stream_messages GROUP BY ALL
),
logged AS (
  SELECT msg_id, batch_time AS stamp, count(*) AS n,
         count(*) FILTER (WHERE regexp_full_match(trim(prediction, ' '), '[+-]?0+(\.0+)?|[+]?0*1(\.0+)?')) AS n_valid
  FROM scoring_log GROUP BY ALL
),
totals AS (
  SELECT msg_id, CAST(sum(f) AS BIGINT) AS n_feed, CAST(sum(l) AS BIGINT) AS n_logged,
         CAST(sum(t) AS BIGINT) AS n_on_time, CAST(sum(v) AS BIGINT) AS n_valid
  FROM (
    SELECT msg_id, n AS f, 0 AS l, 0 AS t, 0 AS v FROM fed
    UNION ALL SELECT msg_id, 0, n, 0, n_valid FROM logged
    UNION ALL SELECT fed.msg_id, 0, 0, least(fed.n, logged.n), 0 FROM fed JOIN logged USING (msg_id, stamp)
  ) GROUP BY msg_id
)
SELECT * FROM totals WHERE NOT (n_feed = n_logged AND n_feed = n_on_time AND n_feed = n_valid)
