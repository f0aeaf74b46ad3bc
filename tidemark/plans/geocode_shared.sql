-- Each recorded reply with the success conditions checked in order, and its
-- flattened values.
reply_checks AS (
  SELECT address_id, http_status, body,
    coalesce(http_status = 200, false) AS status_ok,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS body_ok,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.result') = 'OBJECT' END, false) AS result_ok,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.result.location') = 'OBJECT' END, false) AS location_ok,
    CASE WHEN json_valid(body) THEN json_type(body, '$.result.location.lng') END AS lng_type,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result.location.lng') END AS lng_text,
    CASE WHEN json_valid(body) THEN json_type(body, '$.result.location.lat') END AS lat_type,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result.location.lat') END AS lat_text,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.result.title') END AS title_text
  FROM geo_replies
),
reply_coords AS (
  SELECT *,
    (lng_type IS NULL OR lng_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (lng_type = 'VARCHAR' AND regexp_matches(lng_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
    AND (lat_type IS NULL OR lat_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (lat_type = 'VARCHAR' AND regexp_matches(lat_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))) AS coordinates_ok
  FROM reply_checks
),
flat_replies AS (
  SELECT address_id, http_status, body, status_ok, body_ok, result_ok, location_ok, coordinates_ok,
    (status_ok AND body_ok AND result_ok AND location_ok AND coordinates_ok) AS ok,
    CASE WHEN status_ok AND body_ok AND result_ok AND location_ok AND coordinates_ok THEN title_text ELSE '' END AS title,
    CASE WHEN status_ok AND body_ok AND result_ok AND location_ok AND coordinates_ok THEN TRY_CAST(lng_text AS DOUBLE) ELSE 0.0 END AS lng,
    CASE WHEN status_ok AND body_ok AND result_ok AND location_ok AND coordinates_ok THEN TRY_CAST(lat_text AS DOUBLE) ELSE 0.0 END AS lat
  FROM reply_coords
)