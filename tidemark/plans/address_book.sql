-- needs: geocode_shared
WITH submitted AS (
  SELECT a.address, a.address_id, coalesce(f.ok, false) AS ok, f.title, f.lng, f.lat,
    row_number() OVER (PARTITION BY a.address ORDER BY a.submitted_at, a.address_id) AS place
  FROM addresses a LEFT JOIN flat_replies f USING (address_id)
  WHERE a.address IS NOT NULL
),
texts AS (SELECT address, count(*) AS n, min(place) FILTER (ok) AS first FROM submitted GROUP BY address)
SELECT t.address, t.first IS NOT NULL AS ok, s.address_id, CASE WHEN t.first IS NULL THEN '' ELSE s.title END AS title,
  CASE WHEN t.first IS NULL THEN 0.0 ELSE s.lng END AS lng, CASE WHEN t.first IS NULL THEN 0.0 ELSE s.lat END AS lat,
  coalesce(t.first, t.n) AS calls, t.n - coalesce(t.first, t.n) AS saved
FROM texts t LEFT JOIN submitted s ON s.address = t.address AND s.place = t.first
