-- needs: amounts_shared
, slots AS (
  SELECT account_key, amount, prior_max_ms, ((event_ms - (((event_ms % 10000) + 10000) % 10000)) // 10000 + r.i) * 10000 AS end_ms
  FROM timed_valid, range(1, 7) r(i))
SELECT to_timestamp(0) + to_milliseconds(end_ms) AS window_end, account_key, CAST(sum(amount) AS BIGINT) AS total,
  count(*) AS n_rows
FROM slots WHERE prior_max_ms IS NULL OR prior_max_ms < end_ms - 1
GROUP BY end_ms, account_key
