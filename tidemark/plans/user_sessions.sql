-- needs: behavior_shared
, gaps AS (
  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous
  FROM behavior_parsed WHERE reason IS NULL),
numbered AS (
  SELECT *, sum(CASE WHEN event_time <= previous + INTERVAL 30 MINUTES THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session_no FROM gaps)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
  count(DISTINCT item_id) AS items,
  count(*) FILTER (translate(action, 'BUY', 'buy') = 'buy') AS buys
FROM numbered GROUP BY user_id, session_no
