-- Raw agreement and Cohen's kappa per pair of raters over their common lines.
WITH subs AS (
  SELECT DISTINCT log_id, labeller, labelled_at, CASE WHEN regexp_matches(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS v
  FROM hand_labels
),
kept AS (
  SELECT log_id, labeller, arg_max(v, labelled_at) AS label, max(labelled_at) AS labelled_at
  FROM subs WHERE v IS NOT NULL GROUP BY log_id, labeller
),
consensus AS (
  SELECT log_id, CAST(count(*) AS INTEGER) AS n_raters,
         CAST(count(*) FILTER (WHERE label = 1.0) AS INTEGER) AS n_positive,
         CASE WHEN 2 * count(*) FILTER (WHERE label = 1.0) > count(*) THEN 1.0::DOUBLE
              WHEN 2 * count(*) FILTER (WHERE label = 1.0) < count(*) THEN 0.0::DOUBLE END AS label
  FROM kept GROUP BY log_id
),
pairs AS (
  SELECT a.labeller AS labeller_a, b.labeller AS labeller_b, a.label AS la, b.label AS lb
  FROM kept a JOIN kept b ON a.log_id = b.log_id AND a.labeller < b.labeller
),
agg AS (
  SELECT labeller_a, labeller_b, count(*) AS n_common, count(*) FILTER (WHERE la = lb) AS n_agree,
         avg(la) AS qa, avg(lb) AS qb
  FROM pairs GROUP BY labeller_a, labeller_b
)
SELECT labeller_a, labeller_b, n_common, n_agree, n_agree / n_common AS agreement,
       CASE WHEN qa * qb + (1 - qa) * (1 - qb) <> 1
            THEN (n_agree / n_common - (qa * qb + (1 - qa) * (1 - qb))) / (1 - (qa * qb + (1 - qa) * (1 - qb))) END AS kappa
FROM agg
