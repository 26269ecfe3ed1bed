-- Each business's mean over the latest rating of every author, pulled towards the site's mean.
WITH latest AS (
    SELECT DISTINCT ON (business_id, user_id) business_id, stars
    FROM reviews
    WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars BETWEEN 1 AND 5
    ORDER BY business_id, user_id, date DESC NULLS LAST, stars DESC
)
SELECT business_id, count(*) AS rater_count, avg(stars) AS mean_stars,
    (sum(stars) + 10 * (SELECT avg(stars) FROM latest)) / (count(*) + 10) AS weighted_stars
FROM latest
GROUP BY business_id
