-- Trim, strip punctuation, squeeze repeats.
WITH s1 AS (SELECT *, regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS _stripped FROM labelled_posts),
s2 AS (SELECT *, string_split(_stripped, '') AS _chars FROM s1),
s3 AS (
  SELECT * EXCLUDE (_stripped, _chars),
    CASE WHEN _stripped IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS cleaned
  FROM s2
)
SELECT row_id, text, cleaned FROM s3
