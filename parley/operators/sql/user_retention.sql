-- Users of each weekly cohort who posted again, by weeks since their first message.
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', CAST(timezone('UTC', date_added) AS DATE)) AS week FROM messages),
     c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
     n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT CAST(c.cohort_week AS DATE) AS cohort_week, CAST(date_diff('day', c.cohort_week, a.week) // 7 AS BIGINT) AS weeks_later,
       any_value(n.cohort_users) AS cohort_users, count(*) AS active_users
FROM a JOIN c ON a.user_id IS NOT DISTINCT FROM c.user_id JOIN n ON n.cohort_week = c.cohort_week
GROUP BY 1, 2
