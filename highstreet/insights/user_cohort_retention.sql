-- The users of each sign-up month who wrote a review or a tip in each later month.
WITH members AS (
    SELECT user_id,
        date_trunc('month', min(try_cast(member_since AS TIMESTAMP)))::DATE AS cohort_month
    FROM site_users
    WHERE user_id IS NOT NULL
        AND strftime(try_cast(member_since AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = member_since
    GROUP BY user_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
),
written AS (
    SELECT user_id, date FROM reviews UNION ALL SELECT user_id, date FROM tips
)
SELECT cohort_month, date_diff('month', cohort_month, date::DATE)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN sizes USING (cohort_month) JOIN written USING (user_id)
WHERE date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
