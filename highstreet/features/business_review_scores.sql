-- Distinct reviews, stars and votes per business.
SELECT business_id, count(DISTINCT review_id) AS total_users_reviewed, sum(stars) AS total_stars,
    sum(useful)::BIGINT AS total_useful, sum(funny)::BIGINT AS total_funny,
    sum(cool)::BIGINT AS total_cool,
    sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received
FROM reviews
GROUP BY ALL
