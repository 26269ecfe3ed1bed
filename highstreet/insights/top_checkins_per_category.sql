-- The 20 most visited open businesses of each category, with their share of its check-ins.
WITH categorized AS (
    SELECT DISTINCT business_id, category
    FROM businesses, unnest(string_split(lower(categories), ', ')) AS piece(category)
    WHERE business_id IS NOT NULL AND category <> ''
),
counts AS (
    SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS check_in_count
    FROM checkins
    WHERE date IS NOT NULL AND business_id IN (SELECT business_id FROM businesses WHERE is_open = 1)
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY check_in_count DESC, business_id))::INT
        AS position,
    business_id, check_in_count,
    check_in_count / sum(check_in_count) OVER (PARTITION BY category) AS share
FROM categorized JOIN counts USING (business_id)
QUALIFY position <= 20
