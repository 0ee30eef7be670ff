-- First arrival of each message within a one-hour horizon; exact copies once.
WITH pairs AS (SELECT DISTINCT ON (msg_id, arrived_at) * FROM stream_messages ORDER BY msg_id, arrived_at),
l AS (SELECT *, lag(arrived_at) OVER (PARTITION BY msg_id ORDER BY arrived_at) AS prev FROM pairs)
SELECT msg_id, arrived_at, sent_at, author, lang, value FROM l
WHERE prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) > 3600000000
