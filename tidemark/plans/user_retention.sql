-- needs: behavior_shared
, days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM behavior_parsed WHERE reason IS NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS users, count(*) / any_value(size) AS share
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY ALL
