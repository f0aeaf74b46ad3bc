-- Both amount feeds split at commas and validated; valid timed rows carry the
-- largest event time (epoch ms) of valid rows before them in arrival order.
keyed_split AS (SELECT *, string_split(line, ',') AS f FROM keyed_amount_lines),
keyed_parsed AS (
  SELECT line_id, arrived_at, line, f[1] AS account_key,
    TRY_CAST(NULLIF(regexp_extract(f[2], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) AS amount,
    len(f) AS n_fields
  FROM keyed_split
),
keyed_checked AS (
  SELECT *, CASE WHEN n_fields < 2 THEN 'too_few_fields' WHEN amount IS NULL THEN 'bad_number' END AS reason
  FROM keyed_parsed
),
keyed_valid AS (SELECT line_id, arrived_at, account_key, amount FROM keyed_checked WHERE reason IS NULL),
timed_split AS (SELECT *, string_split(line, ',') AS f FROM timed_amount_lines),
timed_parsed AS (
  SELECT line_id, arrived_at, line, f[2] AS account_key,
    TRY_CAST(NULLIF(regexp_extract(f[1], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS event_ms,
    TRY_CAST(NULLIF(regexp_extract(f[3], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS INTEGER) AS amount,
    len(f) AS n_fields
  FROM timed_split
),
timed_checked AS (
  SELECT *, CASE WHEN n_fields < 3 THEN 'too_few_fields' WHEN event_ms IS NULL OR amount IS NULL THEN 'bad_number' END AS reason
  FROM timed_parsed
),
timed_valid AS (
  SELECT line_id, arrived_at, to_timestamp(0) + to_milliseconds(event_ms) AS event_time, event_ms, account_key, amount,
    max(event_ms) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ms
  FROM timed_checked WHERE reason IS NULL
),
timed_tumbling AS (
  SELECT *, (event_ms - (((event_ms % 5000) + 5000) % 5000)) AS start_ms FROM timed_valid
)