-- needs: behavior_shared
SELECT slot * 300000 AS window_end_ms, item_id, count(*) AS views
FROM view_slots
WHERE prior_max_us IS NULL OR prior_max_us < slot * 300000000 + 60000000
GROUP BY 1, 2
