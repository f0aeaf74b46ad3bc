-- needs: behavior_shared
SELECT to_timestamp(0) + to_microseconds((epoch_us(arrived_at) // 3600000000) * 3600000000) AS hour_start,
  count(*) AS records,
  CAST(count(*) FILTER (WHERE prior_max_us - event_us > 60000000) AS DOUBLE) / count(*) AS share_1m,
  CAST(count(*) FILTER (WHERE prior_max_us - event_us > 300000000) AS DOUBLE) / count(*) AS share_5m,
  CAST(count(*) FILTER (WHERE prior_max_us - event_us > 3600000000) AS DOUBLE) / count(*) AS share_1h
FROM valid_behavior GROUP BY 1
