-- needs: words_shared
SELECT line_id, pos, word, running_count FROM sp_numbered
