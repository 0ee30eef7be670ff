-- Copies, re-deliveries and distinct ids per UTC day.
WITH r AS (SELECT msg_id, arrived_at, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM stream_messages),
pairs AS (SELECT DISTINCT msg_id, arrived_at, day FROM r),
firsts AS (SELECT msg_id, min(arrived_at) AS first FROM r GROUP BY msg_id),
redel AS (
  SELECT p.day, count(*) AS n FROM pairs p JOIN firsts f ON p.msg_id = f.msg_id
  WHERE p.arrived_at > f.first GROUP BY p.day
),
d AS (SELECT day, count(*) AS n_rows, count(DISTINCT (msg_id, arrived_at)) AS n_pairs, count(DISTINCT msg_id) AS n_ids FROM r GROUP BY day)
SELECT d.day, n_rows, n_rows - n_pairs AS n_copies, COALESCE(redel.n, 0) AS n_redelivered, n_ids
FROM d LEFT JOIN redel ON d.day = redel.day
