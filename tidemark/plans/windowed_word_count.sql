-- needs: words_shared
SELECT to_timestamp(0) + to_microseconds((epoch_us(sent_at) // 60000000) * 60000000) AS window_start, word,
  count(*) AS n
FROM ws_tokens WHERE word <> '' GROUP BY 1, 2
