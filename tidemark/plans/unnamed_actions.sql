-- needs: behavior_shared
SELECT action, count(*) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM behavior_parsed
WHERE reason IS NULL AND action NOT IN (SELECT action FROM action_names)
GROUP BY action
