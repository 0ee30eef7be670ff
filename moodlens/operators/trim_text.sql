-- Texts without leading and trailing code points U+0000..U+0020.
SELECT row_id, text, regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed FROM labelled_posts
