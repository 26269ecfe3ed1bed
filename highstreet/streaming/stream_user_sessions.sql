-- Each user's runs of reviews and tips with no pause longer than 30 minutes.
WITH instants AS (
    SELECT user_id, date, sum(is_review) AS review_rows, sum(1 - is_review) AS tip_rows
    FROM (
        SELECT user_id, date, 1 AS is_review FROM reviews
        UNION ALL SELECT user_id, date, 0 FROM tips
    )
    WHERE user_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
paused AS (
    SELECT *, date - lag(date) OVER (PARTITION BY user_id ORDER BY date) AS pause FROM instants
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY date) AS session_number
    FROM paused
)
SELECT user_id, min(date) AS session_start, max(date) AS session_end,
    sum(review_rows)::BIGINT AS review_rows, sum(tip_rows)::BIGINT AS tip_rows
FROM numbered
GROUP BY user_id, session_number
