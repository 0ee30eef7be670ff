-- Per day: feed tokens, and those that no accepted text of the training corpus holds.
WITH texts AS (
  SELECT CAST(arrived_at AS DATE) AS day, value AS text
  FROM (SELECT DISTINCT msg_id, arrived_at, value FROM stream_messages)
  UNION ALL
  SELECT NULL, text FROM labelled_posts
  WHERE corpus = 'cluster_posts' AND text IS NOT NULL
    AND regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^([+-]?0+|[+]?0*[14])(\.0+)?$')
),
chars AS (
  SELECT day, string_split(regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '') AS c
  FROM texts
),
cleaned AS (
  SELECT day, array_to_string(list_filter(c, lambda x, i:
    NOT (i > 2 AND x = c[i - 1] AND x = c[i - 2] AND x NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') AS t
  FROM chars
),
tokens AS (
  SELECT day, list_filter(regexp_split_to_array(
    lower(regexp_replace(replace(t, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]'), lambda w: w <> '') AS words
  FROM cleaned
),
known AS (SELECT DISTINCT unnest(words) AS w FROM tokens WHERE day IS NULL),
feed AS (SELECT day, unnest(words) AS w FROM tokens WHERE day IS NOT NULL),
counts AS (
  SELECT day, count(*) AS n_tokens, count(*) FILTER (WHERE known.w IS NULL) AS n_unseen
  FROM feed LEFT JOIN known ON feed.w = known.w GROUP BY day
)
SELECT day, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_unseen, 0) AS n_unseen,
       CASE WHEN coalesce(n_tokens, 0) = 0 THEN 0.0::DOUBLE ELSE n_unseen / n_tokens END AS unseen_share
FROM (SELECT DISTINCT day FROM tokens WHERE day IS NOT NULL) LEFT JOIN counts USING (day)
