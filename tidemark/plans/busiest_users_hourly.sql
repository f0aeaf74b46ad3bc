-- needs: behavior_shared
, counts AS (
  SELECT to_timestamp(0) + to_microseconds(CAST(floor(event_us / 3600000000.0) AS BIGINT) * 3600000000) AS hour_start,
    user_id, count(*) AS events
  FROM behavior_parsed WHERE reason IS NULL GROUP BY 1, 2)
SELECT hour_start, CAST(rnk AS INTEGER) AS rnk, user_id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY events DESC, user_id) AS rnk FROM counts)
WHERE rnk <= 5
