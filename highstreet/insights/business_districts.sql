-- Chains of businesses that each have at least four others within 300 metres, and their fringes.
WITH RECURSIVE located AS (
    SELECT DISTINCT ON (business_id) business_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM businesses
    WHERE business_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)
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
neighbours AS (
    SELECT business_id, other_id FROM distances WHERE metres <= 300
),
cores AS (
    SELECT business_id FROM neighbours GROUP BY ALL HAVING count(*) >= 4
),
reached(business_id, core_id) AS (
    SELECT business_id, business_id FROM cores
    UNION
    SELECT other_id, core_id
    FROM reached JOIN cores USING (business_id) JOIN neighbours USING (business_id)
)
SELECT business_id, business_id IN (SELECT business_id FROM cores) AS is_core,
    min(core_id) AS district_id
FROM located LEFT JOIN reached USING (business_id)
GROUP BY business_id
