-- needs: words_shared
, counted AS (SELECT word, count(*) AS n FROM ws_tokens WHERE word <> '' GROUP BY word)
SELECT CAST(rnk AS INTEGER) AS rnk, word, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rnk FROM counted) WHERE rnk <= 20
