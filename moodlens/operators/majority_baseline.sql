-- Always-majority predictor per corpus.
WITH acc AS (
  SELECT row_id, corpus, text, CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END AS label FROM labelled_posts
  WHERE text IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) = 0 THEN 0.0::DOUBLE WHEN (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IN (1, 4) THEN 1.0::DOUBLE END) IS NOT NULL
),
c AS (SELECT corpus, count(*) AS n_valid, count(*) FILTER (WHERE label = 1.0) AS n_pos FROM acc GROUP BY corpus),
m AS (
  SELECT corpus, n_valid, CASE WHEN 2 * n_pos >= n_valid THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS majority_label,
         CASE WHEN 2 * n_pos >= n_valid THEN n_pos ELSE n_valid - n_pos END / n_valid AS p
  FROM c
)
SELECT corpus, n_valid, majority_label, p, p AS accuracy, p * 2 * p / (p + 1) AS weighted_f1,
       CASE WHEN majority_label = 1.0 THEN 2 * p / (p + 1) ELSE 0.0::DOUBLE END AS positive_f1
FROM m
