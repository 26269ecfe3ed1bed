-- Business review scores over all exported and delivered rows at once.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
all_rows AS (
    SELECT business_id, review_id, stars, useful, funny, cool, NULL::TIMESTAMP AS delivered_at
    FROM reviews
    WHERE business_id IS NOT NULL
    UNION ALL
    SELECT doc ->> 'business_id',
        if(json_type(doc, 'review_id') = 'VARCHAR', doc ->> 'review_id', NULL),
        if(json_type(doc, 'stars') <> 'VARCHAR', try_cast(doc ->> 'stars' AS DOUBLE), NULL),
        if(json_type(doc, 'useful') LIKE '%INT', try_cast(doc ->> 'useful' AS BIGINT), NULL),
        if(json_type(doc, 'funny') LIKE '%INT', try_cast(doc ->> 'funny' AS BIGINT), NULL),
        if(json_type(doc, 'cool') LIKE '%INT', try_cast(doc ->> 'cool' AS BIGINT), NULL),
        delivered_at
    FROM parsed
    WHERE dataset = 'review' AND json_type(doc, 'business_id') = 'VARCHAR'
)
SELECT business_id, count(DISTINCT review_id) AS total_users_reviewed,
    sum(stars) + sum(useful) + sum(funny) + sum(cool) AS total_rate_value_received,
    max(delivered_at) AS last_delivery
FROM all_rows
GROUP BY ALL
