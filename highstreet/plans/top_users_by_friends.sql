-- The 50 account rows with the most friends, among users who have written a review.
WITH profiles AS (
    SELECT user_id, name, member_since,
        coalesce(len(string_split(friends, ', ')), -1)::INT AS friends_number, fans,
        useful::BIGINT + funny + cool AS total_rate_value_sent,
        compliment_hot::BIGINT + compliment_more + compliment_profile + compliment_cute
            + compliment_list + compliment_note + compliment_plain + compliment_cool
            + compliment_funny + compliment_writer + compliment_photos AS total_compliment_received
    FROM site_users
),
author_scores AS (
    SELECT user_id, count(review_id) AS total_review_counts,
        sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received
    FROM reviews
    GROUP BY ALL
)
SELECT *
FROM profiles JOIN author_scores USING (user_id)
ORDER BY friends_number DESC, 1, 2, 3, 5, 6, 7
LIMIT 50
