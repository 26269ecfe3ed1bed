-- Each author's review count, score and latest review.
SELECT user_id, count(review_id) AS total_review_counts,
    sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received,
    max(date) AS latest_review
FROM reviews
WHERE user_id IS NOT NULL
GROUP BY ALL
