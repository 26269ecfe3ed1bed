-- The visits to each city by the home city of the visitor.
WITH places AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city
    FROM businesses
    ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
),
written AS (
    SELECT *
    FROM (
        SELECT user_id, business_id, if(stars BETWEEN 1 AND 5, stars, NULL) AS stars FROM reviews
        UNION ALL SELECT user_id, business_id, NULL FROM tips
    ) JOIN places USING (business_id)
    WHERE user_id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
),
homes AS (
    SELECT user_id, state AS home_state, city AS home_city
    FROM written
    GROUP BY user_id, state, city
    QUALIFY sum(count(DISTINCT business_id)) OVER (PARTITION BY user_id) >= 3
        AND row_number() OVER (
            PARTITION BY user_id ORDER BY count(DISTINCT business_id) DESC, state, city
        ) = 1
)
SELECT state, city, home_state, home_city,
    count(DISTINCT (user_id, business_id)) AS visit_count, count(DISTINCT user_id) AS user_count,
    visit_count / sum(visit_count) OVER (PARTITION BY state, city) AS share,
    avg(stars) AS mean_stars
FROM written LEFT JOIN homes USING (user_id)
GROUP BY state, city, home_state, home_city
