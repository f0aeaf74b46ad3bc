-- needs: behavior_shared
, firsts AS (SELECT user_id, min(arrival_pos) AS first_pos FROM valid_behavior GROUP BY user_id),
total AS (SELECT count(*) AS n FROM valid_behavior),
checkpoints AS (SELECT CAST(1 AS BIGINT) << CAST(k AS BIGINT) AS checkpoint FROM total, range(0, 63) r(k)
                WHERE (CAST(1 AS BIGINT) << CAST(k AS BIGINT)) < n)
SELECT checkpoint, checkpoint + 1 AS rows_seen,
  (SELECT count(*) FROM firsts WHERE first_pos <= checkpoint) AS users
FROM checkpoints
