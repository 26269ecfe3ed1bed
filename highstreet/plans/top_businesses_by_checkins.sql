-- The 20 open, complete listings with at least 40 weekly hours that have the most check-ins.
WITH listed AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
),
attribute_entries AS (
    SELECT business_id, entry.key AS key, entry.value AS value,
        regexp_replace(regexp_replace(entry.value, '^u''(.*)''$', '\1'), '^''(.*)''$', '\1')
            AS unquoted
    FROM (SELECT business_id, unnest(map_entries(attributes)) AS entry FROM listed)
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
),
complete AS (
    SELECT business_id, sum(abs(closes - opens)) / 60 AS total_business_hours
    FROM ranges
    WHERE business_id IN (SELECT business_id FROM attribute_entries WHERE unquoted <> 'False')
    GROUP BY ALL
),
pieces AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM checkins
),
checkin_totals AS (
    SELECT business_id, count(*) AS check_in_count, max(piece) AS latest_checkout,
        min(piece) AS first_checkout
    FROM pieces
    GROUP BY ALL
)
SELECT business_id, name, state, city, is_open, total_business_hours, check_in_count,
    latest_checkout, first_checkout
FROM listed JOIN complete USING (business_id) JOIN checkin_totals USING (business_id)
WHERE is_open = 1 AND total_business_hours >= 40
ORDER BY check_in_count DESC, business_id, name, state, city
LIMIT 20
