-- needs: behavior_shared
, valid AS (SELECT *, translate(action, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM behavior_parsed WHERE reason IS NULL),
ended AS (SELECT max(event_time) AS latest FROM valid),
matched AS (
  SELECT c.log_offset, c.user_id, c.item_id, c.event_time AS cart_time, min(b.event_time) AS bought_time
  FROM (SELECT * FROM valid WHERE kind = 'cart') c LEFT JOIN (SELECT * FROM valid WHERE kind = 'buy') b
    ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.event_time >= c.event_time
    AND b.event_time <= c.event_time + INTERVAL 24 HOURS
  GROUP BY ALL)
SELECT matched.*, CASE WHEN bought_time IS NOT NULL THEN 'bought'
  WHEN latest <= cart_time + INTERVAL 24 HOURS THEN 'open' ELSE 'abandoned' END AS outcome
FROM matched, ended
