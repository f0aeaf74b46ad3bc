-- needs: amounts_shared
SELECT line_id, account_key, amount, earlier, total::DOUBLE / earlier AS usual
FROM (
  SELECT line_id, account_key, amount, count(*) OVER before AS earlier, sum(amount::HUGEINT) OVER before AS total,
    sum(amount::HUGEINT * amount) OVER before AS squares
  FROM keyed_valid
  WINDOW before AS (PARTITION BY account_key ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE earlier >= 30
  AND (earlier::HUGEINT * amount - total::HUGEINT) * (earlier::HUGEINT * amount - total::HUGEINT)
    > 9 * (earlier::HUGEINT * squares::HUGEINT - total::HUGEINT * total::HUGEINT)
