-- Per year, the reviews of that year's award holders and those of all other users.
WITH awards AS (
    SELECT DISTINCT user_id AS holder_id,
        unnest(string_split(replace(elite, '20,20', '2020'), ',')) AS piece
    FROM site_users
)
SELECT year(date)::INT AS review_year, holder_id IS NOT NULL AS is_elite, count(*) AS rating_count,
    count(DISTINCT user_id) AS reviewer_count, avg(stars) AS mean_stars, avg(useful) AS mean_useful
FROM reviews LEFT JOIN awards ON holder_id = user_id AND piece = strftime(date, '%Y')
WHERE stars BETWEEN 1 AND 5 AND date IS NOT NULL AND user_id IN (SELECT user_id FROM site_users)
GROUP BY ALL
