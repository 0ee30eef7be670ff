-- Texts without ASCII punctuation.
SELECT row_id, text, regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g') AS stripped FROM labelled_posts
