-- needs: behavior_shared
, latest AS (
  SELECT user_id, item_id, arg_max(log_offset, (arrived_at, log_offset)) AS last_offset,
    arg_max(action, (arrived_at, log_offset)) AS last_action, max((arrived_at, log_offset)) AS k
  FROM behavior_parsed WHERE reason IS NULL GROUP BY user_id, item_id)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, item_id, last_offset, last_action FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY k DESC) AS rnk FROM latest) WHERE rnk <= 3
