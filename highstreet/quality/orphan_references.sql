-- Per link between two tables, the rows whose id is null, unknown or known.
WITH known AS (
    SELECT 'business_id' AS source_column, business_id AS id, true AS is_known FROM businesses
    UNION SELECT 'user_id', user_id, true FROM site_users
),
mentions AS (
    SELECT 'reviews' AS source_table, 'business_id' AS source_column, business_id AS id FROM reviews
    UNION ALL SELECT 'reviews', 'user_id', user_id FROM reviews
    UNION ALL SELECT 'tips', 'business_id', business_id FROM tips
    UNION ALL SELECT 'tips', 'user_id', user_id FROM tips
    UNION ALL SELECT 'checkins', 'business_id', business_id FROM checkins
),
links(source_table, source_column) AS (
    VALUES ('reviews', 'business_id'), ('reviews', 'user_id'), ('tips', 'business_id'),
        ('tips', 'user_id'), ('checkins', 'business_id')
)
SELECT source_table, source_column, count(mentions.source_table) AS total_rows,
    count(mentions.source_table) - count(id) AS null_rows,
    count(id) FILTER (is_known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (is_known IS NULL) AS orphan_ids,
    count(is_known) AS matched_rows
FROM links
LEFT JOIN mentions USING (source_table, source_column)
LEFT JOIN known USING (source_column, id)
GROUP BY ALL
