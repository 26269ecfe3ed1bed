-- The distinct check-ins of each business over the export and the deliveries.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
lists AS (
    SELECT business_id, date, false AS was_delivered FROM checkins WHERE business_id IS NOT NULL
    UNION ALL
    SELECT doc ->> 'business_id', doc ->> 'date', true
    FROM parsed
    WHERE dataset = 'checkin' AND json_type(doc, 'business_id') = 'VARCHAR'
        AND json_type(doc, 'date') = 'VARCHAR'
),
visits AS (
    SELECT business_id, try_cast(piece AS TIMESTAMP) AS visited_at,
        bool_and(was_delivered) AS is_added
    FROM (SELECT *, unnest(regexp_split_to_array(date, ',[\s\v]*')) AS piece FROM lists)
    WHERE strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = piece
    GROUP BY ALL
)
SELECT business_id, count(*) AS check_in_count, count(*) FILTER (is_added) AS added_count,
    min(visited_at) AS first_at, max(visited_at) AS latest_at
FROM visits
GROUP BY ALL
