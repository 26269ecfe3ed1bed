-- The check-ins of each business that fall into none of its opening ranges.
WITH ranges AS (
    SELECT business_id, day_name, minutes[1] AS opens, minutes[2] AS closes
    FROM (
        SELECT business_id, entry.key AS day_name,
            list_transform(string_split(entry.value, '-'), lambda clock:
                CASE WHEN regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]?\d')
                THEN split_part(clock, ':', 1)::INT * 60 + split_part(clock, ':', 2)::INT END
            ) AS minutes
        FROM (SELECT business_id, unnest(map_entries(hours)) AS entry FROM businesses)
    )
),
openings AS (
    SELECT * FROM ranges
    WHERE opens + closes IS NOT NULL AND day_name IN
        ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
),
pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
visits AS (
    SELECT business_id, try_cast(piece AS TIMESTAMP) AS visited_at
    FROM pieces
    WHERE business_id IS NOT NULL
        AND strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
),
judged AS (
    SELECT business_id, NOT EXISTS (
        FROM openings
        WHERE business_id = timed.business_id AND (
            day_name = dayname(visited_at) AND clock >= opens
                AND (clock < closes OR closes <= opens)
            OR day_name = dayname(visited_at::DATE - 1) AND closes <= opens AND clock < closes
        )
    ) AS is_outside
    FROM (SELECT *, hour(visited_at) * 60 + minute(visited_at) AS clock FROM visits) timed
    WHERE business_id IN (SELECT business_id FROM openings)
)
SELECT business_id, count(*) AS check_in_count, count(*) FILTER (is_outside) AS outside_count,
    outside_count / check_in_count AS outside_share
FROM judged
GROUP BY business_id
