-- needs: behavior_shared
SELECT log_offset, arrived_at, user_id, item_id, category_id, action, event_time
FROM behavior_parsed WHERE reason IS NULL
