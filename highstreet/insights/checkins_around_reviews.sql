-- The last check-in before each review, and the check-ins of the 30 days on either side.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
visits AS (
    SELECT business_id, try_cast(piece AS TIMESTAMP) AS visited_at
    FROM pieces
    WHERE business_id IS NOT NULL
        AND strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
),
asked AS (
    SELECT DISTINCT review_id, business_id, date AS reviewed_at
    FROM reviews
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL
)
SELECT review_id, business_id, reviewed_at,
    max(visited_at) FILTER (visited_at <= reviewed_at) AS previous_check_in,
    count(*) FILTER (visited_at > reviewed_at - INTERVAL 30 DAYS AND visited_at <= reviewed_at)
        AS before_count,
    count(*) FILTER (visited_at > reviewed_at AND visited_at <= reviewed_at + INTERVAL 30 DAYS)
        AS after_count
FROM asked LEFT JOIN visits USING (business_id)
GROUP BY ALL
