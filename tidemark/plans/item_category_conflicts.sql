-- needs: behavior_shared
, per_cat AS (SELECT item_id, category_id, count(*) AS n FROM behavior_parsed WHERE reason IS NULL GROUP BY 1, 2)
SELECT item_id, count(*) AS n_categories, arg_min(category_id, (-n, category_id)) AS main_category_id,
  CAST(sum(n) AS BIGINT) AS n_records
FROM per_cat GROUP BY item_id HAVING count(*) >= 2
