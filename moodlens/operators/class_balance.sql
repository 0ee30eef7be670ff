-- Rows per corpus and class (null for unusable labels) with their share.
WITH c AS (SELECT corpus, CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END AS label, count(*) AS n FROM labelled_posts GROUP BY 1, 2)
SELECT corpus, label, n, n / sum(n) OVER (PARTITION BY corpus) AS share FROM c
