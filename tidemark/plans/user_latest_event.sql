-- needs: behavior_shared
SELECT user_id,
  arg_max(log_offset, (event_us, arrived_at, log_offset)) AS log_offset,
  arg_max(item_id, (event_us, arrived_at, log_offset)) AS item_id,
  arg_max(action, (event_us, arrived_at, log_offset)) AS action,
  arg_max(event_time, (event_us, arrived_at, log_offset)) AS event_time,
  count(*) AS events
FROM behavior_parsed WHERE reason IS NULL GROUP BY user_id
