-- Texts (cleaned, lower-cased) labelled both 0 and 1 within a corpus.
WITH acc AS (
  SELECT row_id, corpus, text, CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END AS label FROM labelled_posts
  WHERE text IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END) IS NOT NULL
),
s1 AS (SELECT *, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM acc),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
)
SELECT corpus, lower(regexp_replace(replace(cleaned, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS form, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_positive
FROM s3 GROUP BY 1, 2
HAVING count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label = 1.0) < count(*)
