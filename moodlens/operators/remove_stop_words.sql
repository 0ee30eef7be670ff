-- Tokens without the cleaned English stop words.
WITH sw0 AS (SELECT word AS text FROM stop_words WHERE lang = 'en'),
s1 AS (SELECT *, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM sw0),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
),
sw AS (SELECT list(DISTINCT lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))) AS words FROM s3),
p AS (SELECT * FROM labelled_posts WHERE text IS NOT NULL),
p1 AS (SELECT row_id, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM p),
p2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM p1),
p3 AS (
  SELECT row_id, array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') AS cleaned
  FROM p2
),
t AS (SELECT row_id, CASE WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) IS NULL THEN NULL WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) = '' THEN [''] WHEN regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM p3)
SELECT row_id, list_filter(tokens, lambda x: NOT list_contains(sw.words, x)) AS filtered FROM t, sw
