-- The age of the delivered reviews and tips at their delivery, in whole hours.
WITH written AS (
    SELECT dataset, delivered_at,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END
            ->> 'date' AS text
    FROM feed_lines
    WHERE dataset IN ('review', 'tip')
),
aged AS (
    SELECT *,
        CASE WHEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
            THEN text::TIMESTAMP END AS written_at,
        trunc(epoch(delivered_at - written_at) / 3600)::BIGINT AS hours
    FROM written
)
SELECT dataset, delivered_at, count(hours) AS dated_lines,
    count(*) FILTER (hours >= 48) AS late_lines,
    count(*) FILTER (written_at > delivered_at) AS future_lines,
    median(hours) AS median_age_hours, max(hours) AS max_age_hours
FROM aged
GROUP BY ALL
