-- The start, end and length of every opening-hour range.
WITH listed AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
),
ranges AS (
    SELECT business_id, day_name, minutes[1] AS opens, minutes[2] AS closes
    FROM (
        SELECT business_id, entry.key AS day_name,
            list_transform(string_split(entry.value, '-'), lambda clock:
                CASE WHEN regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]?\d')
                THEN split_part(clock, ':', 1)::INT * 60 + split_part(clock, ':', 2)::INT END
            ) AS minutes
        FROM (SELECT business_id, unnest(map_entries(hours)) AS entry FROM listed)
    )
)
SELECT business_id, day_name,
    printf('%02d:%02d', opens // 60, opens % 60) AS start_time,
    printf('%02d:%02d', closes // 60, closes % 60) AS end_time,
    abs(closes - opens) / 60 AS duration_hours
FROM ranges
