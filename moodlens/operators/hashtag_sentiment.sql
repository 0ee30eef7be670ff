-- Messages per day and hashtag, and the share that the live run called positive.
WITH arrivals AS (
  SELECT msg_id, min(arrived_at) AS arrived_at, count(DISTINCT arrived_at) AS n_arrivals,
         arg_min({'author': author, 'lang': lang, 'text': value}, arrived_at) AS first
  FROM stream_messages GROUP BY msg_id
),
classes AS (
  SELECT msg_id, min(class) AS low, max(class) AS high
  FROM (SELECT msg_id, CASE WHEN regexp_matches(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS class FROM scoring_log) GROUP BY msg_id
),
messages AS (
  SELECT a.msg_id, a.arrived_at, first.author AS author, first.lang AS lang, first.text AS text, n_arrivals,
         CASE WHEN low = high THEN low END AS prediction
  FROM arrivals a LEFT JOIN classes c ON a.msg_id = c.msg_id
),
tags AS (
  SELECT msg_id, arrived_at, prediction,
         unnest(regexp_extract_all(' ' || text, '[^\pL\pM\p{Nd}_&]#([\pL\pM\p{Nd}_]+)', 1)) AS tag
  FROM messages
),
carried AS (SELECT DISTINCT msg_id, CAST(arrived_at AS DATE) AS day, prediction, lower(regexp_replace(replace(tag, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS hashtag FROM tags)
SELECT day, hashtag, count(*) AS n_messages, count(prediction) AS n_scored,
       count(*) FILTER (WHERE prediction = 1) AS n_positive,
       CASE WHEN count(prediction) > 0 THEN count(*) FILTER (WHERE prediction = 1) / count(prediction) END AS positive_share
FROM carried GROUP BY day, hashtag
