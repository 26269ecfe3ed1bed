-- The latest version of each review among the exported rows and the delivered lines.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
versions AS (
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
        NULL::BIGINT AS source_line_id
    FROM reviews
    WHERE review_id IS NOT NULL
    UNION ALL
    SELECT doc ->> 'review_id', doc ->> 'user_id', doc ->> 'business_id',
        if(json_type(doc, 'stars') <> 'VARCHAR', try_cast(doc ->> 'stars' AS DOUBLE), NULL),
        if(json_type(doc, 'useful') LIKE '%INT', try_cast(doc ->> 'useful' AS BIGINT), NULL),
        if(json_type(doc, 'funny') LIKE '%INT', try_cast(doc ->> 'funny' AS BIGINT), NULL),
        if(json_type(doc, 'cool') LIKE '%INT', try_cast(doc ->> 'cool' AS BIGINT), NULL),
        doc ->> 'text',
        CASE WHEN strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = written
            THEN written::TIMESTAMP END,
        line_id
    FROM (SELECT *, doc ->> 'date' AS written FROM parsed)
    WHERE dataset = 'review' AND json_type(doc, 'review_id') = 'VARCHAR'
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY date DESC, source_line_id DESC, user_id DESC, business_id DESC, stars DESC,
        useful DESC, funny DESC, cool DESC, text DESC
) = 1
