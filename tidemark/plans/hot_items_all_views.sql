-- needs: behavior_shared
, counted AS (SELECT slot * 300000 AS window_end_ms, item_id, count(*) AS views FROM view_slots GROUP BY 1, 2)
SELECT window_end_ms, CAST(rnk AS INTEGER) AS rnk, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk FROM counted
) WHERE rnk <= 5
