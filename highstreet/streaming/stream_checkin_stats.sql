-- The pieces of each business's check-in lists.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
)
SELECT business_id, count(*) AS check_in_count, max(piece) AS latest_checkout,
    min(piece) AS first_checkout
FROM pieces
WHERE business_id IS NOT NULL
GROUP BY ALL
