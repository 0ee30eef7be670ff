-- Word bigrams of each text's tokens.
WITH s1 AS (SELECT *, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM (SELECT * FROM labelled_posts WHERE text IS NOT NULL)),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
),
t AS (SELECT row_id, CASE WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) IS NULL THEN NULL WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) = '' THEN [''] WHEN regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM s3),
g AS (
  SELECT row_id, CASE WHEN len(tokens) < 2 THEN CAST([] AS VARCHAR[])
         ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) END AS ngrams
  FROM t
)
SELECT row_id, ngrams, CAST(len(ngrams) AS INTEGER) AS n_ngrams FROM g
