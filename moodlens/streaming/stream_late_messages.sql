-- Rows that arrived more than five minutes after they were sent.
SELECT msg_id, author, sent_at, arrived_at, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS delay_s
FROM stream_messages
WHERE sent_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(sent_at) > 300000000
