-- Distinct reviews, tips and check-ins per business key, user key and day.
WITH places AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city,
        dense_rank() OVER (ORDER BY business_id) AS business_key
    FROM businesses
    WHERE business_id IS NOT NULL
    ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
),
accounts AS (
    SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS user_key
    FROM site_users
    WHERE user_id IS NOT NULL
),
pieces AS (
    SELECT DISTINCT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece
    FROM checkins
    WHERE business_id IS NOT NULL
),
events AS (
    SELECT 'review' AS activity, business_id, user_id, date, stars
    FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY date DESC, user_id DESC, business_id DESC, stars DESC
    ) = 1
    UNION ALL
    SELECT 'tip', business_id, user_id, date, NULL
    FROM (FROM tips EXCEPT SELECT NULL, NULL, NULL, NULL, NULL)
    UNION ALL
    SELECT 'checkin', business_id, NULL, try_cast(piece AS TIMESTAMP), NULL
    FROM pieces
    WHERE strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
)
SELECT activity, coalesce(business_key, 0) AS business_key, coalesce(user_key, 0) AS user_key,
    coalesce(strftime(date, '%Y%m%d')::INTEGER, 0) AS date_key,
    count(*) AS event_count, sum(stars) AS total_stars,
    places.business_id, state, city, accounts.user_id
FROM events
    LEFT JOIN places ON events.business_id = places.business_id
    LEFT JOIN accounts ON events.user_id = accounts.user_id
GROUP BY ALL
