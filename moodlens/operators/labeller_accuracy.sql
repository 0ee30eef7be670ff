-- Each rater's kept labels against the majority label of multi-rater lines.
WITH subs AS (
  SELECT DISTINCT log_id, labeller, labelled_at, CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS v FROM hand_labels
),
kept AS (
  SELECT log_id, labeller, arg_max(v, labelled_at) AS label
  FROM subs WHERE v IS NOT NULL GROUP BY log_id, labeller
),
lines AS (
  SELECT log_id,
         CASE WHEN 2 * count(*) FILTER (WHERE label = 1.0) > count(*) THEN 1.0::DOUBLE
              WHEN 2 * count(*) FILTER (WHERE label = 1.0) < count(*) THEN 0.0::DOUBLE END AS majority
  FROM kept GROUP BY log_id HAVING count(*) >= 2
),
j AS (SELECT k.labeller, k.label, l.majority FROM kept k LEFT JOIN lines l ON k.log_id = l.log_id)
SELECT labeller, count(*) AS n_labels, avg(label) AS positive_rate,
       count(majority) AS n_shared,
       count(*) FILTER (WHERE label = majority) AS n_with_majority,
       CASE WHEN count(majority) = 0 THEN 0.0::DOUBLE
            ELSE CAST(count(*) FILTER (WHERE label = majority) AS DOUBLE) / count(majority) END AS majority_agreement
FROM j GROUP BY labeller
