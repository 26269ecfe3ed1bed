-- The pieces of each business's check-in lists, and its rank by their number.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
checkin_totals AS (
    SELECT business_id, count(*) AS check_in_count, max(piece) AS latest_checkout,
        min(piece) AS first_checkout
    FROM pieces
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY check_in_count DESC, business_id NULLS LAST) AS position
FROM checkin_totals
