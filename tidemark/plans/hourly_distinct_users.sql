-- needs: behavior_shared
SELECT to_timestamp(0) + to_microseconds(CAST(floor(event_us / 3600000000.0) AS BIGINT) * 3600000000) AS hour_start,
  CASE WHEN lower(action) IN ('pv', 'cart', 'fav', 'buy') THEN lower(action) ELSE 'other' END AS action_type,
  count(DISTINCT user_id) AS users
FROM behavior_parsed WHERE reason IS NULL GROUP BY 1, 2
