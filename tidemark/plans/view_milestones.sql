-- needs: behavior_shared
SELECT item_id, milestone, log_offset, event_time FROM (
  SELECT item_id, log_offset, event_time,
    row_number() OVER (PARTITION BY item_id ORDER BY arrived_at, log_offset) AS milestone
  FROM valid_behavior WHERE lower(action) = 'pv')
WHERE milestone % 100 = 0
