-- The categorized listing rows as CSV gives them back: text trimmed, and null if then empty.
WITH listed AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
)
SELECT
    nullif(regexp_replace(
        COLUMNS('^(business_id|name|address|city|state|postal_code)$'),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
    ), '') AS "\1",
    stars, review_count, is_open
FROM listed
