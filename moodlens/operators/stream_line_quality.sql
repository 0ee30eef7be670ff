-- Blank, control-character, CR-terminated and overlong lines per UTC day.
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE value <> '' AND regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE regexp_matches(value, '[\x00-\x08\x0B\x0C\x0E-\x1F]')) AS n_control,
       count(*) FILTER (WHERE suffix(value, chr(13))) AS n_cr_end,
       count(*) FILTER (WHERE length(value) > 1000) AS n_long,
       max(length(value)) AS max_chars
FROM stream_messages GROUP BY 1
