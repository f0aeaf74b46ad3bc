-- needs: behavior_shared
SELECT DATE '1970-01-01' + CAST(floor(event_us / 86400000000.0) AS INTEGER) AS day,
  count(DISTINCT user_id) AS users, count(*) AS events
FROM behavior_parsed WHERE reason IS NULL GROUP BY 1
