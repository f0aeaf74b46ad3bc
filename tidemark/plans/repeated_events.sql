-- needs: behavior_shared
SELECT user_id, item_id, category_id, action, event_time, count(*) AS copies, min(log_offset) AS first_offset
FROM behavior_parsed WHERE reason IS NULL GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
