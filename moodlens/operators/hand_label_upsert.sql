-- Current label per (log_id, labeller): latest valid submission, distinct submissions counted.
WITH subs AS (
  SELECT DISTINCT log_id, labeller, labelled_at, CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS v FROM hand_labels
)
SELECT log_id, labeller,
       arg_max(v, labelled_at) FILTER (WHERE v IS NOT NULL) AS label,
       max(labelled_at) FILTER (WHERE v IS NOT NULL) AS labelled_at,
       count(*) AS n_submissions
FROM subs GROUP BY log_id, labeller
HAVING count(*) FILTER (WHERE v IS NOT NULL) > 0
