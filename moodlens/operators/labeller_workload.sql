-- Submissions per rater and UTC day.
SELECT labeller, CAST(timezone('UTC', labelled_at) AS DATE) AS day,
       count(*) AS n_rows,
       count(DISTINCT (log_id, labelled_at)) AS n_distinct,
       count(DISTINCT log_id) AS n_lines,
       count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END) IS NULL) AS n_invalid
FROM hand_labels GROUP BY 1, 2
