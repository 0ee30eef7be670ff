-- Ten senders with most distinct messages per UTC day.
WITH r AS (SELECT msg_id, author, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM stream_messages),
a AS (SELECT day, author, count(DISTINCT msg_id) AS n_ids FROM r WHERE author IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, count(DISTINCT msg_id) AS day_ids FROM r GROUP BY day),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_ids DESC, author ASC) AS rank FROM a)
SELECT k.day, CAST(rank AS INTEGER) AS rank, author, n_ids, n_ids / day_ids AS share
FROM k JOIN t ON k.day = t.day WHERE rank <= 10
