-- Businesses per attribute key and unquoted value.
WITH listed AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
),
attribute_entries AS (
    SELECT business_id, entry.key AS key, entry.value AS value,
        regexp_replace(regexp_replace(entry.value, '^u''(.*)''$', '\1'), '^''(.*)''$', '\1')
            AS unquoted
    FROM (SELECT business_id, unnest(map_entries(attributes)) AS entry FROM listed)
)
SELECT key AS attribute_key, unquoted AS attribute_value,
    count(DISTINCT business_id) AS business_count,
    coalesce(unquoted <> 'False', false) AS counts_as_present
FROM attribute_entries
GROUP BY ALL
