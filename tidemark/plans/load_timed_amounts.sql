-- needs: amounts_shared
SELECT line_id, arrived_at, event_time, account_key, amount FROM timed_valid
