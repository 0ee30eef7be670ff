-- Runs of 3+ equal code points cut to two, except line terminators.
WITH s2 AS (SELECT *, string_split(text, '') AS _chars FROM labelled_posts),
s3 AS (
  SELECT * EXCLUDE (_chars),
    CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_filter(_chars, lambda c, i:
      NOT (i > 2 AND c = _chars[i - 1] AND c = _chars[i - 2]
           AND c NOT IN (chr(10), chr(13), chr(133), chr(8232), chr(8233)))), '') END AS squeezed
  FROM s2
)
SELECT row_id, text, squeezed FROM s3
