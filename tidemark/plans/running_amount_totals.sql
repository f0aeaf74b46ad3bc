-- needs: amounts_shared
SELECT line_id, account_key, amount,
  CAST(sum(amount) OVER (PARTITION BY account_key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM keyed_valid
