-- Each city's ratings in every span of seven days.
WITH places AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city, ' ')) AS city
    FROM businesses
    WHERE business_id IS NOT NULL
    ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST
)
SELECT state, city, date::DATE - days_back::INT AS window_start, count(*) AS rating_count,
    count(*) FILTER (stars <= 2) AS low_count, avg(stars) AS mean_stars
FROM (SELECT *, unnest(range(7)) AS days_back FROM reviews) JOIN places USING (business_id)
WHERE stars BETWEEN 1 AND 5 AND date IS NOT NULL
GROUP BY ALL
