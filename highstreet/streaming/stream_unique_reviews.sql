-- Every distinct review row that has an id.
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews
WHERE review_id IS NOT NULL
