-- The ratings of every name that several businesses share, with its best and its worst outlet.
WITH named AS (
    SELECT business_id, min(lower(trim(name, ' '))) AS chain
    FROM businesses
    WHERE business_id IS NOT NULL AND trim(name, ' ') <> ''
    GROUP BY business_id
),
outlets AS (
    SELECT chain, business_id, count(stars) AS ratings, sum(stars) AS total,
        if(ratings >= 5, total / ratings, NULL) AS own_mean
    FROM named LEFT JOIN (FROM reviews WHERE stars BETWEEN 1 AND 5) USING (business_id)
    GROUP BY chain, business_id
)
SELECT chain, count(*) AS outlet_count, sum(ratings)::BIGINT AS rating_count,
    sum(total) / sum(ratings) AS mean_stars,
    first(business_id ORDER BY own_mean DESC, business_id) FILTER (ratings >= 5) AS best_id,
    max(own_mean) AS best_stars,
    first(business_id ORDER BY own_mean, business_id) FILTER (ratings >= 5) AS worst_id,
    min(own_mean) AS worst_stars
FROM outlets
GROUP BY chain
HAVING count(*) > 1
