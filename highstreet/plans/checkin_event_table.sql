-- Well-formed check-ins per business and month.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
visits AS (
    SELECT business_id, try_cast(piece AS TIMESTAMP) AS visited_at
    FROM pieces
    WHERE business_id IS NOT NULL
        AND strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
)
SELECT business_id, date_trunc('month', visited_at)::DATE AS month_start,
    count(*) AS check_in_count, min(visited_at) AS first_at, max(visited_at) AS latest_at
FROM visits
GROUP BY ALL
