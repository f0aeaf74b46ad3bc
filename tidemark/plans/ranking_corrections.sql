-- needs: behavior_shared
, counted AS (
  SELECT slot * 300000 AS window_end_ms, item_id, count(*) AS views,
    count(*) FILTER (prior_max_us IS NULL OR prior_max_us < slot * 300000000 + 60000000) AS in_time
  FROM view_slots GROUP BY 1, 2),
published AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY in_time DESC, item_id) AS rnk
  FROM counted WHERE in_time > 0),
corrected AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk FROM counted)
SELECT c.window_end_ms, CAST(c.rnk AS INTEGER) AS rnk, p.item_id AS old_item_id, p.in_time AS old_views,
  c.item_id AS new_item_id, c.views AS new_views
FROM corrected c LEFT JOIN published p USING (window_end_ms, rnk)
WHERE c.rnk <= 5 AND (p.item_id, p.in_time) IS DISTINCT FROM (c.item_id, c.views)
