-- Businesses, ratings and their authors by city, by state and overall.
WITH places AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city
    FROM businesses
    WHERE business_id IS NOT NULL
    ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
),
rated AS (
    SELECT * FROM reviews WHERE stars BETWEEN 1 AND 5
)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state, city, count(DISTINCT business_id) AS business_count, count(stars) AS rating_count,
    count(DISTINCT user_id) AS reviewer_count, avg(stars) AS mean_stars,
    median(stars) AS median_stars
FROM places LEFT JOIN rated USING (business_id)
GROUP BY ROLLUP (state, city)
