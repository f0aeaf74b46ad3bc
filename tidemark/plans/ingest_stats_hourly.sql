-- needs: behavior_shared
SELECT to_timestamp(0) + to_microseconds((epoch_us(arrived_at) // 3600000000) * 3600000000) AS hour_start,
  CAST(sum(copies) AS BIGINT) AS log_rows, count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
  count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
FROM behavior_parsed GROUP BY 1
