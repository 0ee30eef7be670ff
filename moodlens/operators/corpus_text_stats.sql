-- Size, missing and repeated texts, lengths and token counts per corpus.
WITH s1 AS (SELECT corpus, text, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM labelled_posts),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
),
t AS (SELECT *, len(CASE WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) IS NULL THEN NULL WHEN lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) = '' THEN [''] WHEN regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(regexp_replace(lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS n_tok FROM s3)
SELECT corpus, count(*) AS n_rows, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(DISTINCT text) AS n_distinct_text, avg(length(text)) AS avg_chars,
       max(length(text)) AS max_chars, avg(n_tok) AS avg_tokens,
       count(*) FILTER (WHERE cleaned = '') AS n_empty_clean
FROM t GROUP BY corpus
