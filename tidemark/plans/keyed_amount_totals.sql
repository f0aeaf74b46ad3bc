-- needs: amounts_shared
SELECT account_key, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n_rows FROM keyed_valid GROUP BY account_key
