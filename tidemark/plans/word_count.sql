-- needs: words_shared
SELECT word, count(*) AS count FROM ws_tokens GROUP BY word
