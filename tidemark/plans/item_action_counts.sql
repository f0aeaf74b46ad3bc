-- needs: behavior_shared
SELECT item_id,
  count(*) FILTER (WHERE lower(action) = 'pv') AS views,
  count(*) FILTER (WHERE lower(action) = 'cart') AS carts,
  count(*) FILTER (WHERE lower(action) = 'fav') AS favs,
  count(*) FILTER (WHERE lower(action) = 'buy') AS buys,
  count(*) FILTER (WHERE lower(action) NOT IN ('pv', 'cart', 'fav', 'buy')) AS others
FROM behavior_parsed WHERE reason IS NULL GROUP BY item_id
