-- needs: behavior_shared
, steps AS (
  SELECT user_id, item_id AS next_item_id,
    lag(item_id) OVER (PARTITION BY user_id ORDER BY event_time, arrived_at, log_offset) AS item_id
  FROM behavior_parsed WHERE reason IS NULL AND translate(action, 'PV', 'pv') = 'pv'),
counted AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps
  WHERE item_id != next_item_id GROUP BY ALL)
SELECT item_id, CAST(rnk AS INTEGER) AS rnk, next_item_id, users FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS rnk FROM counted) WHERE rnk <= 5
