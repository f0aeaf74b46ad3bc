-- needs: behavior_shared, dimension_shared
SELECT e.log_offset, e.arrived_at, e.user_id, e.item_id, e.category_id, e.action, e.event_time,
  CASE WHEN n.action IS NULL THEN '' ELSE n.action_name END AS action_name
FROM behavior_parsed e LEFT JOIN current_names n ON e.action = n.action
WHERE e.reason IS NULL
