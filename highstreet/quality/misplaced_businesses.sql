-- The locations of businesses that are missing, impossible or over 50 km from their city's median.
WITH places AS (
    SELECT DISTINCT business_id, state, lower(trim(city, ' ')) AS city,
        latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
    FROM businesses
    WHERE business_id IS NOT NULL
),
centres AS (
    SELECT state, city, radians(median(floor(latitude * 100)) / 100) AS north,
        radians(median(floor(longitude * 100)) / 100) AS east
    FROM places
    WHERE in_range AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
),
measured AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon,
        sin(lat) * sin(north) + cos(lat) * cos(north) * cos(lon - east) >= cos(50 / 6371) AS near,
        sin(lon) * sin(north) + cos(lon) * cos(north) * cos(lat - east) >= cos(50 / 6371) AS turned
    FROM places LEFT JOIN centres USING (state, city)
)
SELECT business_id, state, city, latitude, longitude,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
        WHEN in_range AND near THEN NULL
        WHEN turned THEN 'swapped'
        WHEN NOT in_range THEN 'out_of_range'
        WHEN NOT near THEN 'far_from_city'
    END AS problem
FROM measured
WHERE problem IS NOT NULL
