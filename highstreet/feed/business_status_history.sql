-- One version per change of a business's open flag or rating between deliveries.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
states AS (
    SELECT doc ->> 'business_id' AS business_id, delivered_at,
        if(json_type(doc, 'is_open') LIKE '%INT', try_cast(doc ->> 'is_open' AS INT), NULL)
            AS is_open,
        if(json_type(doc, 'stars') <> 'VARCHAR', try_cast(doc ->> 'stars' AS FLOAT), NULL) AS stars
    FROM parsed
    WHERE dataset = 'business' AND json_type(doc, 'business_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY business_id, delivered_at ORDER BY line_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY business_id ORDER BY delivered_at)
    QUALIFY row_number() OVER in_order = 1
        OR is_open IS DISTINCT FROM lag(is_open) OVER in_order
        OR stars IS DISTINCT FROM lag(stars) OVER in_order
)
SELECT business_id, (row_number() OVER in_order)::INT AS version_number, is_open, stars,
    delivered_at AS valid_from, lead(delivered_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY business_id ORDER BY delivered_at)
