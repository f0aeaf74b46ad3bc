-- needs: behavior_shared
, valid AS (SELECT * FROM behavior_parsed WHERE reason IS NULL),
touched AS (SELECT user_id, item_id, max((arrived_at, log_offset)) AS k FROM valid GROUP BY ALL),
recent AS (SELECT user_id, item_id FROM touched QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY k DESC) <= 3),
steps AS (
  SELECT user_id, item_id AS next_item_id,
    lag(item_id) OVER (PARTITION BY user_id ORDER BY event_time, arrived_at, log_offset) AS item_id
  FROM valid WHERE translate(action, 'PV', 'pv') = 'pv'),
pairs AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps WHERE item_id != next_item_id GROUP BY ALL),
counted AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) <= 5),
scores AS (
  SELECT recent.user_id, next_item_id AS item_id, CAST(sum(users) AS BIGINT) AS score
  FROM recent JOIN counted USING (item_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rnk, item_id, score
FROM scores ANTI JOIN touched USING (user_id, item_id) QUALIFY rnk <= 5
