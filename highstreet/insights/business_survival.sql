-- The Kaplan-Meier survival curve of the businesses of each category, by months of activity.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
activity AS (
    SELECT business_id, date FROM reviews
    UNION ALL SELECT business_id, date FROM tips
    UNION ALL SELECT business_id, try_cast(piece AS TIMESTAMP) FROM pieces
    WHERE strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
),
lifetimes AS (
    SELECT business_id, min(is_open) = 0 AS is_closed,
        date_diff('month', min(date), if(is_closed, max(date), max(max(date)) OVER ())) AS months
    FROM businesses JOIN activity USING (business_id)
    WHERE is_open IN (0, 1) AND date IS NOT NULL
    GROUP BY business_id
),
categorized AS (
    SELECT DISTINCT business_id, category
    FROM businesses, unnest(string_split(lower(categories), ', ')) AS piece(category)
    WHERE category <> ''
),
counted AS (
    SELECT category, months::INTEGER AS months_active,
        (sum(count(*)) OVER (PARTITION BY category ORDER BY months DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_closed) AS closed_count, count(*) FILTER (NOT is_closed) AS open_count
    FROM lifetimes JOIN categorized USING (business_id)
    GROUP BY category, months
)
SELECT *,
    product(1 - closed_count / at_risk) OVER (PARTITION BY category ORDER BY months_active)
        AS survival
FROM counted
