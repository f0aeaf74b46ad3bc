-- Tokens of each text line, cut at every ASCII whitespace character (ws_tokens)
-- or at U+0020 only (sp_tokens), with trailing empty tokens dropped, an empty
-- line giving one empty token and a blank-only line none; pos is 0-based.
ws_arrays AS (
  SELECT line_id, sent_at,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks
  FROM word_lines
),
ws_tokens AS (
  SELECT line_id, sent_at, unnest(toks) AS word, unnest(generate_series(0, len(toks) - 1)) AS pos FROM ws_arrays
),
sp_arrays AS (
  SELECT line_id, sent_at,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM word_lines
),
sp_tokens AS (
  SELECT line_id, sent_at, unnest(toks) AS word, unnest(generate_series(0, len(toks) - 1)) AS pos FROM sp_arrays
),
sp_numbered AS (
  SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
    row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count
  FROM sp_tokens
)