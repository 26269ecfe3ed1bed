-- The 20 businesses of each city with the highest review score.
WITH places AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city
    FROM businesses
    WHERE business_id IS NOT NULL
    ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
),
scores AS (
    SELECT business_id, count(DISTINCT review_id) AS total_users_reviewed,
        sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received
    FROM reviews
    GROUP BY ALL
),
placed AS (
    SELECT state, city, business_id, total_users_reviewed + total_rate_value_received AS score
    FROM places JOIN scores USING (business_id)
)
SELECT state, city,
    (row_number() OVER (PARTITION BY state, city ORDER BY score DESC, business_id))::INT
        AS position,
    business_id, score
FROM placed
QUALIFY position <= 20
