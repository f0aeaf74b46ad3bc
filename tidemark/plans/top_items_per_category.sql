-- needs: behavior_shared
, counts AS (
  SELECT DATE '1970-01-01' + CAST(floor(event_us / 86400000000.0) AS INTEGER) AS day, category_id, item_id,
    count(*) AS views
  FROM behavior_parsed WHERE reason IS NULL AND lower(action) = 'pv' GROUP BY 1, 2, 3)
SELECT day, category_id, CAST(rnk AS INTEGER) AS rnk, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY views DESC, item_id) AS rnk FROM counts)
WHERE rnk <= 3
