-- Two-minute batch end of each arrival, as timestamp and UTC text.
WITH b AS (
  SELECT msg_id, arrived_at,
         (epoch_ms(arrived_at) // 120000) * 120000 + 120000 AS end_ms FROM stream_messages
)
SELECT msg_id, arrived_at, timezone('UTC', epoch_ms(end_ms)) AS batch_end,
       strftime(epoch_ms(end_ms), '%Y-%m-%d %H:%M:%S') AS batch_text
FROM b
