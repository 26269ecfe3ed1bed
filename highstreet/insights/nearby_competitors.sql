-- The open businesses within 500 metres of each open business that share a category with it.
WITH located AS (
    SELECT DISTINCT ON (business_id) business_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM businesses
    WHERE business_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0) AND is_open = 1
    ORDER BY business_id, latitude, longitude
),
distances AS (
    SELECT a.business_id, b.business_id AS other_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))) AS metres
    FROM located a JOIN located b
        ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005 AND a.business_id <> b.business_id
),
categorized AS (
    SELECT DISTINCT business_id, category
    FROM businesses, unnest(string_split(lower(categories), ', ')) AS piece(category)
    WHERE business_id IS NOT NULL AND category <> ''
),
labels AS (
    SELECT business_id AS id, list(category) AS names FROM categorized GROUP BY ALL
),
competitors AS (
    SELECT distances.*
    FROM distances JOIN labels own ON own.id = business_id JOIN labels other ON other.id = other_id
    WHERE metres <= 500 AND list_has_any(own.names, other.names)
)
SELECT business_id, count(other_id) AS competitor_count,
    first(other_id ORDER BY metres, other_id) AS nearest_id, min(metres) AS nearest_metres
FROM located LEFT JOIN competitors USING (business_id)
GROUP BY ALL
