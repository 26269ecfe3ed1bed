-- Tips whose author reviewed the same business within the following week.
SELECT DISTINCT user_id, business_id, tips.date AS tipped_at, review_id, reviews.date AS reviewed_at
FROM tips JOIN reviews USING (user_id, business_id)
WHERE review_id IS NOT NULL AND reviews.date BETWEEN tips.date AND tips.date + INTERVAL 168 HOURS
