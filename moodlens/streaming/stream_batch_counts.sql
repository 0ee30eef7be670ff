-- Lines, blank lines and distinct ids per two-minute arrival batch.
SELECT timezone('UTC', epoch_ms((epoch_ms(arrived_at) // 120000) * 120000 + 120000)) AS batch_end,
       count(*) AS n_lines, count(*) FILTER (WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS n_blank,
       count(DISTINCT msg_id) AS n_ids
FROM stream_messages GROUP BY 1
