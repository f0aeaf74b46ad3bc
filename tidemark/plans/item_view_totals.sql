-- needs: behavior_shared
SELECT item_id, count(*) AS views, max(event_time) AS last_event_time
FROM behavior_parsed WHERE reason IS NULL AND lower(action) = 'pv' GROUP BY item_id
