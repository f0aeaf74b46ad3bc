-- needs: behavior_shared
, typed AS (
  SELECT DISTINCT item_id, DATE '1970-01-01' + CAST(floor(event_us / 86400000000.0) AS INTEGER) AS day, user_id,
    lower(action) AS action_type
  FROM behavior_parsed WHERE reason IS NULL AND lower(action) IN ('pv', 'cart', 'buy')),
funnel AS (
  SELECT item_id, day,
    count(*) FILTER (WHERE action_type = 'pv') AS viewers,
    count(*) FILTER (WHERE action_type = 'cart') AS carters,
    count(*) FILTER (WHERE action_type = 'buy') AS buyers
  FROM typed GROUP BY item_id, day)
SELECT item_id, day, viewers, carters, buyers,
  CASE WHEN viewers > 0 THEN CAST(buyers AS DOUBLE) / viewers END AS view_to_buy
FROM funnel
