-- needs: behavior_shared
, typed_slots AS (
  SELECT v.*, lower(action) AS action_type,
    ((event_us - (((event_us % 300000000) + 300000000) % 300000000)) // 300000000) + r.i AS slot
  FROM valid_behavior v, range(1, 13) r(i)
  WHERE lower(action) IN ('pv', 'cart', 'fav', 'buy')),
counted AS (
  SELECT slot * 300000 AS window_end_ms, action_type, item_id, count(*) AS n
  FROM typed_slots
  WHERE prior_max_us IS NULL OR prior_max_us < slot * 300000000 + 60000000
  GROUP BY 1, 2, 3)
SELECT window_end_ms, action_type, CAST(rnk AS INTEGER) AS rnk, item_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms, action_type ORDER BY n DESC, item_id) AS rnk
  FROM counted) WHERE rnk <= 5
