-- needs: amounts_shared
, slots AS (
  SELECT account_key, amount, (epoch_us(arrived_at) // 1000000 + r.i) AS end_s
  FROM keyed_valid, range(1, 6) r(i))
SELECT to_timestamp(0) + to_seconds(end_s - 5) AS window_start, to_timestamp(0) + to_seconds(end_s) AS window_end,
  account_key, CAST(sum(amount) AS BIGINT) AS total, end_s - 1 AS emit_second
FROM slots GROUP BY end_s, account_key
