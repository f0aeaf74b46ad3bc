-- needs: amounts_shared
, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY account_key ORDER BY line_id) - 1) // 5 + 1 AS window_no FROM keyed_valid)
SELECT account_key, window_no, CAST(sum(amount) AS BIGINT) AS total, max(line_id) AS end_line_id
FROM numbered GROUP BY account_key, window_no HAVING count(*) = 5
