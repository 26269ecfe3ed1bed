-- Each business's check-ins by weekday and hour.
WITH pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
visits AS (
    SELECT business_id, try_cast(piece AS TIMESTAMP) AS visited_at
    FROM pieces
    WHERE business_id IS NOT NULL
        AND strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
),
hourly AS (
    SELECT business_id, isodow(visited_at)::INT AS weekday_number,
        hour(visited_at)::INT AS hour_of_day, count(*) AS check_in_count
    FROM visits
    GROUP BY ALL
)
SELECT *, check_in_count / sum(check_in_count) OVER (PARTITION BY business_id) AS share,
    row_number() OVER (
        PARTITION BY business_id ORDER BY check_in_count DESC, weekday_number, hour_of_day
    ) = 1 AS is_peak
FROM hourly
