-- Per category and attribute, the mean rating of the businesses with and without it.
WITH categorized AS (
    SELECT DISTINCT business_id, category
    FROM businesses, unnest(string_split(lower(categories), ', ')) AS piece(category)
    WHERE business_id IS NOT NULL AND category <> ''
),
attribute_entries AS (
    SELECT business_id, entry.key AS key, entry.value AS value,
        regexp_replace(regexp_replace(entry.value, '^u''(.*)''$', '\1'), '^''(.*)''$', '\1')
            AS unquoted
    FROM (SELECT business_id, unnest(map_entries(attributes)) AS entry FROM businesses)
),
held AS (
    SELECT DISTINCT business_id, lower(key) AS attribute, true AS has_it
    FROM attribute_entries
    WHERE unquoted <> 'False'
),
rated AS (
    SELECT business_id, category, avg(stars) AS rating
    FROM categorized JOIN reviews USING (business_id)
    WHERE stars BETWEEN 1 AND 5
    GROUP BY ALL
),
combinations AS (
    SELECT DISTINCT category, attribute FROM rated JOIN held USING (business_id)
)
SELECT category, attribute, count(has_it) AS with_count, count(*) - count(has_it) AS without_count,
    avg(rating) FILTER (has_it) AS mean_with, avg(rating) FILTER (has_it IS NULL) AS mean_without
FROM combinations JOIN rated USING (category) LEFT JOIN held USING (business_id, attribute)
GROUP BY ALL
