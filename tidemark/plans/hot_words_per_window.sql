-- needs: words_shared
, counted AS (
  SELECT (epoch_us(sent_at) // 300000000 + r.i) * 300000 AS window_end_ms, word, count(*) AS n
  FROM ws_tokens, range(1, 13) r(i) WHERE word <> '' GROUP BY 1, 2)
SELECT window_end_ms, CAST(rnk AS INTEGER) AS rnk, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY n DESC, word) AS rnk FROM counted)
WHERE rnk <= 5
