-- needs: words_shared
SELECT word, running_count // 5 AS window_no, CAST(5 AS BIGINT) AS total, line_id AS end_line_id, pos AS end_pos
FROM sp_numbered WHERE running_count % 5 = 0
