-- Corpus rows without text or with an unusable label, and why.
SELECT row_id, corpus, text, label AS raw_label,
       CASE WHEN text IS NULL THEN 'null_text' ELSE 'bad_label' END AS reason
FROM labelled_posts
WHERE text IS NULL OR (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END) IS NULL
