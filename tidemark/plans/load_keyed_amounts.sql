-- needs: amounts_shared
SELECT line_id, arrived_at, account_key, amount FROM keyed_valid
