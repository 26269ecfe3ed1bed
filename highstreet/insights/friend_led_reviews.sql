-- The authors of each business who came after a friend that they list.
WITH listings AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM site_users)
    WHERE friend_id NOT IN ('', 'None') AND friend_id <> user_id
),
firsts AS (
    SELECT business_id, user_id, min(date) AS first_at
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
led AS (
    SELECT DISTINCT own.business_id, own.user_id, true AS is_led
    FROM firsts own JOIN listings USING (user_id)
    JOIN firsts theirs ON theirs.user_id = friend_id AND theirs.business_id = own.business_id
    WHERE theirs.first_at < own.first_at
)
SELECT business_id, count(*) AS reviewer_count, count(is_led) AS friend_led_count,
    count(is_led) / count(*) AS friend_led_share
FROM firsts LEFT JOIN led USING (business_id, user_id)
GROUP BY ALL
