-- Behaviour log as typed records: one row per log_offset, the validity rule, and
-- for valid records the largest event time (epoch microseconds) before each in
-- arrival order.
behavior_records AS (
  SELECT log_offset, any_value(arrived_at) AS arrived_at, any_value(line) AS line, count(*) AS copies
  FROM behavior_lines GROUP BY log_offset
),
behavior_split AS (
  SELECT *, string_split(line, ',') AS f FROM behavior_records
),
behavior_numbers AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(f[1], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS n_user,
    TRY_CAST(NULLIF(regexp_extract(f[2], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS n_item,
    TRY_CAST(NULLIF(regexp_extract(f[3], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS n_category,
    TRY_CAST(NULLIF(regexp_extract(f[5], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS n_seconds
  FROM behavior_split
),
behavior_parsed AS (
  SELECT log_offset, arrived_at, line, copies,
    CASE WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN n_user IS NULL OR n_item IS NULL OR n_category IS NULL OR n_seconds IS NULL THEN 'bad_number'
    END AS reason,
    n_user AS user_id, n_item AS item_id, n_category AS category_id, f[4] AS action,
    CASE WHEN abs(n_seconds) <= 9223372036854 THEN to_timestamp(0) + to_microseconds(n_seconds * 1000000) END AS event_time,
    CASE WHEN abs(n_seconds) <= 9223372036854 THEN n_seconds * 1000000 END AS event_us
  FROM behavior_numbers
),
valid_behavior AS (
  SELECT log_offset, arrived_at, user_id, item_id, category_id, action, event_time, event_us,
    max(event_us) OVER (ORDER BY arrived_at, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_us,
    row_number() OVER (ORDER BY arrived_at, log_offset) - 1 AS arrival_pos
  FROM behavior_parsed WHERE reason IS NULL
),
view_slots AS (
  -- Each view with the 12 slots (5-minute window ends) holding its event time.
  SELECT v.*, ((event_us - (((event_us % 300000000) + 300000000) % 300000000)) // 300000000) + r.i AS slot
  FROM valid_behavior v, range(1, 13) r(i)
  WHERE lower(action) = 'pv'
)
