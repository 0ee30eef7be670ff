-- Per model: lines, scored lines, confusion counts and quality figures.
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
attached AS (
  SELECT p.log_id, p.model, p.batch_time, p.text, CASE WHEN regexp_matches(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CASE WHEN TRY_CAST(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 0 THEN 0.0::DOUBLE WHEN TRY_CAST(regexp_replace(p.prediction, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) = 1 THEN 1.0::DOUBLE END END AS prediction,
         c.label, COALESCE(c.n_raters, 0) AS n_raters
  FROM prediction_log p LEFT JOIN consensus c ON p.log_id = c.log_id
),
scored AS (
  SELECT * FROM attached WHERE prediction IS NOT NULL AND label IS NOT NULL
),
c AS (
  SELECT a.model, n_lines, COALESCE(s.n, 0) AS n, COALESCE(tp, 0) AS tp, COALESCE(fp, 0) AS fp,
         COALESCE(fn, 0) AS fn, COALESCE(tn, 0) AS tn
  FROM (SELECT model, count(*) AS n_lines FROM attached GROUP BY model) a
  LEFT JOIN (SELECT model, count(*) AS n,
         count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS tp,
         count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS fp,
         count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS fn,
         count(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS tn FROM scored GROUP BY model) s ON a.model = s.model
)
SELECT model, n_lines, n AS n_scored, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0::DOUBLE ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0::DOUBLE ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0::DOUBLE ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN n = 0 THEN 0.0::DOUBLE ELSE CAST(tp + tn AS DOUBLE) / n END AS accuracy,
       CASE WHEN n = 0 THEN 0.0::DOUBLE ELSE ((tp + fn) * CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0::DOUBLE ELSE 2.0 * tp / (2 * tp + fp + fn) END + (tn + fp) * CASE WHEN 2 * tn + fp + fn = 0 THEN 0.0::DOUBLE ELSE 2.0 * tn / (2 * tn + fp + fn) END) / n END AS weighted_f1
FROM c
