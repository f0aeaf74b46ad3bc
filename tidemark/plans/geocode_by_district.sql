-- needs: geocode_shared
, good AS (
  SELECT a.address, f.body,
    CASE WHEN json_type(f.body, '$.result.address_components') = 'OBJECT' THEN true ELSE false END AS comp_ok
  FROM addresses a JOIN flat_replies f USING (address_id) WHERE f.ok),
parts AS (
  SELECT address,
    CASE WHEN comp_ok AND json_type(body, '$.result.address_components.province') = 'VARCHAR'
         THEN json_extract_string(body, '$.result.address_components.province') END AS province,
    CASE WHEN comp_ok AND json_type(body, '$.result.address_components.city') = 'VARCHAR'
         THEN json_extract_string(body, '$.result.address_components.city') END AS city,
    CASE WHEN comp_ok AND json_type(body, '$.result.address_components.district') = 'VARCHAR'
         THEN json_extract_string(body, '$.result.address_components.district') END AS district
  FROM good)
SELECT province, city, district, count(*) AS addresses, count(DISTINCT address) AS distinct_texts
FROM parts GROUP BY 1, 2, 3
