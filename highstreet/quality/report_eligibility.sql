-- The first rule of the check-in report that each business fails.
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
long_hours AS (
    SELECT business_id FROM ranges GROUP BY ALL HAVING sum(abs(closes - opens)) >= 2400
),
visited AS (
    SELECT business_id FROM checkins WHERE business_id IS NOT NULL AND date IS NOT NULL
)
SELECT DISTINCT business_id,
    CASE
        WHEN business_id NOT IN (SELECT business_id FROM listed) THEN 'no_categories'
        WHEN business_id NOT IN (
            SELECT business_id FROM attribute_entries WHERE unquoted <> 'False'
        ) THEN 'no_attributes'
        WHEN business_id NOT IN (SELECT business_id FROM ranges) THEN 'no_hours'
        WHEN business_id NOT IN (SELECT business_id FROM listed WHERE is_open = 1) THEN 'not_open'
        WHEN business_id NOT IN (SELECT business_id FROM long_hours) THEN 'short_hours'
        WHEN business_id NOT IN (SELECT business_id FROM visited) THEN 'no_checkins'
        ELSE 'eligible'
    END AS verdict
FROM businesses
WHERE business_id IS NOT NULL
