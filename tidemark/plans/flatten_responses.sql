-- needs: geocode_shared
SELECT address_id, ok, title, lng, lat FROM flat_replies
