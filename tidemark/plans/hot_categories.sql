-- needs: behavior_shared
, counted AS (
  SELECT slot * 300000 AS window_end_ms, category_id, count(*) AS views
  FROM view_slots
  WHERE prior_max_us IS NULL OR prior_max_us < slot * 300000000 + 60000000
  GROUP BY 1, 2)
SELECT window_end_ms, CAST(rnk AS INTEGER) AS rnk, category_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, category_id) AS rnk FROM counted
) WHERE rnk <= 5
