-- needs: behavior_shared, dimension_shared
SELECT to_timestamp(0) + to_microseconds(CAST(floor(e.event_us / 3600000000.0) AS BIGINT) * 3600000000) AS hour_start,
  CASE WHEN n.action IS NULL THEN '' ELSE n.action_name END AS action_name, count(*) AS events
FROM behavior_parsed e LEFT JOIN current_names n ON e.action = n.action
WHERE e.reason IS NULL
GROUP BY 1, 2
