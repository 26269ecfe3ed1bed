-- The shown and the held review count and rating of each business and user.
WITH shown AS (
    SELECT 'business' AS entity_type, business_id AS entity_id, max(review_count) AS shown_count,
        max(stars) AS shown_stars
    FROM businesses GROUP BY business_id
    UNION ALL
    SELECT 'user', user_id, max(review_count), max(average_stars) FROM site_users GROUP BY user_id
),
held AS (
    SELECT 'business' AS entity_type, business_id AS entity_id, review_id, stars FROM reviews
    UNION ALL SELECT 'user', user_id, review_id, stars FROM reviews
)
SELECT entity_type, entity_id, shown_count, count(DISTINCT review_id) AS held_count,
    shown_count - count(DISTINCT review_id) AS count_gap, shown_stars,
    avg(stars) FILTER (stars BETWEEN 1 AND 5) AS held_stars
FROM shown LEFT JOIN held USING (entity_type, entity_id)
WHERE entity_id IS NOT NULL
GROUP BY entity_type, entity_id, shown_count, shown_stars
