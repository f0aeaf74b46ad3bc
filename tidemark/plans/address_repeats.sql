-- needs: geocode_shared
, joined AS (
  SELECT a.address_id, a.address, a.submitted_at, coalesce(f.ok, false) AS ok, f.title
  FROM addresses a LEFT JOIN flat_replies f USING (address_id)
  WHERE a.address IS NOT NULL)
SELECT address, count(*) AS submissions,
  arg_min(address_id, (submitted_at, address_id)) AS first_address_id, min(submitted_at) AS first_submitted_at,
  count(*) FILTER (WHERE ok) AS ok_replies,
  count(DISTINCT CASE WHEN ok THEN title END) AS distinct_titles
FROM joined GROUP BY address HAVING count(*) >= 2
