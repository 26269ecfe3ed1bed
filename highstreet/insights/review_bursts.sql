-- The fullest 48 hours of each business, where they hold at least five reviews.
WITH timed AS (
    SELECT business_id, min(date) AS written_at
    FROM reviews
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
    GROUP BY business_id, review_id
),
counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY business_id ORDER BY written_at RANGE INTERVAL 48 HOURS PRECEDING
    ) AS recent
    FROM timed
)
SELECT business_id, first(written_at ORDER BY recent DESC, written_at) AS peak_end,
    max(recent) AS peak_reviews, count(*) AS review_count, max(recent) / count(*) AS peak_share
FROM counted
GROUP BY business_id
HAVING max(recent) >= 5
