-- needs: behavior_shared
, counted AS (
  SELECT slot * 300000 AS window_end_ms, item_id, count(*) AS views
  FROM view_slots
  WHERE prior_max_us IS NULL OR prior_max_us < slot * 300000000 + 60000000
  GROUP BY 1, 2),
ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk FROM counted)
  WHERE rnk <= 5)
SELECT window_end_ms, window_end_ms + 1 AS fire_ms,
  string_agg('(' || item_id || ',' || views || ',' || window_end_ms || ')|', '' ORDER BY rnk) AS report
FROM ranked GROUP BY window_end_ms
