-- The 20 categorized businesses with the most reviews, stars and votes.
WITH listed AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
),
scores AS (
    SELECT business_id, count(DISTINCT review_id) AS total_users_reviewed,
        sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received
    FROM reviews
    GROUP BY ALL
)
SELECT (row_number() OVER (
        ORDER BY total_users_reviewed + total_rate_value_received DESC NULLS LAST, business_id
    ))::INT AS position, *
FROM scores SEMI JOIN listed USING (business_id)
QUALIFY position <= 20
