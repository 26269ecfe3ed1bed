-- The last delivered record of each business, and the exported rows of all others.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
winners AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'name' AS name, doc ->> 'city' AS city,
        doc ->> 'state' AS state, doc ->> 'postal_code' AS postal_code,
        if(json_type(doc, 'stars') <> 'VARCHAR', try_cast(doc ->> 'stars' AS FLOAT), NULL) AS stars,
        if(json_type(doc, 'review_count') LIKE '%INT',
            try_cast(doc ->> 'review_count' AS INT), NULL) AS review_count,
        if(json_type(doc, 'is_open') LIKE '%INT', try_cast(doc ->> 'is_open' AS INT), NULL)
            AS is_open,
        line_id AS source_line_id
    FROM parsed
    WHERE dataset = 'business' AND json_type(doc, 'business_id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY delivered_at DESC, line_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT business_id, name, city, state, postal_code, stars, review_count, is_open, NULL
FROM businesses ANTI JOIN winners USING (business_id)
WHERE business_id IS NOT NULL
