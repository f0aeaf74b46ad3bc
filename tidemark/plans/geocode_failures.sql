-- needs: geocode_shared
SELECT a.address_id, f.http_status,
  CASE WHEN f.address_id IS NULL THEN 'no_reply'
       WHEN f.http_status IS NULL THEN 'timeout'
       WHEN NOT f.status_ok THEN 'http_status'
       WHEN NOT f.body_ok THEN 'bad_body'
       WHEN NOT f.result_ok THEN 'no_result'
       WHEN NOT f.location_ok THEN 'no_location'
       ELSE 'bad_coordinate' END AS reason
FROM addresses a LEFT JOIN flat_replies f USING (address_id)
WHERE f.address_id IS NULL OR NOT f.ok
