-- Rows and distinct ids per sender and UTC arrival hour.
SELECT author, timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS hour, count(*) AS n_rows, count(DISTINCT msg_id) AS n_ids
FROM stream_messages GROUP BY 1, 2
