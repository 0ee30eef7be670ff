-- Tokens of hand-labelled lines per model, with the errors on them.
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
),
s1 AS (SELECT *, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM scored WHERE text IS NOT NULL),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
),
t AS (SELECT model, prediction, label, unnest(list_distinct(CASE WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) IS NULL THEN NULL WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) = '' THEN [''] WHEN regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END)) AS token FROM s3),
usual AS (SELECT model, avg(CAST(prediction <> label AS INTEGER)) AS share FROM s3 GROUP BY model),
n AS (
  SELECT model, token, count(*) AS n_lines,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS n_false_positive,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS n_false_negative
  FROM t WHERE token <> '' GROUP BY model, token
)
SELECT n.*, (n_false_positive + n_false_negative) / n_lines AS error_rate,
       CASE WHEN share > 0 THEN (n_false_positive + n_false_negative) / n_lines / share END AS lift
FROM n JOIN usual USING (model)
