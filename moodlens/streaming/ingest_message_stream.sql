-- The feed unchanged, with its UTC arrival date.
SELECT msg_id, arrived_at, sent_at, author, lang, value, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date FROM stream_messages
