-- For every rule on the values of a row: the rows of its table, and those that break it.
WITH accounts AS (
    SELECT member_since,
        [*COLUMNS('^(review_count|fans|useful|funny|cool|compliment_.*)$')] AS counters
    FROM site_users
)
SELECT 'businesses' AS source_table, 'stars_off_scale' AS rule, count(*) AS total_rows,
    count(*) FILTER (stars NOT BETWEEN 1 AND 5) AS violating_rows
FROM businesses
UNION ALL
SELECT 'businesses', 'unknown_open_flag', count(*), count(*) FILTER (is_open NOT IN (0, 1))
FROM businesses
UNION ALL
SELECT 'businesses', 'unusable_location', count(*),
    count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 AND longitude = 0)
FROM businesses
UNION ALL
SELECT 'site_users', 'malformed_sign_up', count(*), count(*) FILTER (
    member_since IS DISTINCT FROM strftime(try_cast(member_since AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
)
FROM accounts
UNION ALL
SELECT 'site_users', 'negative_counter', count(*), count(*) FILTER (list_min(counters) < 0)
FROM accounts
UNION ALL
SELECT 'site_users', 'saturated_counter', count(*), count(*) FILTER (2147483647 IN counters)
FROM accounts
UNION ALL
SELECT 'reviews', 'stars_off_scale', count(*), count(*) FILTER (stars NOT BETWEEN 1 AND 5)
FROM reviews
UNION ALL
SELECT 'reviews', 'negative_votes', count(*), count(*) FILTER (useful < 0 OR funny < 0 OR cool < 0)
FROM reviews
UNION ALL
SELECT 'reviews', 'empty_text', count(*), count(*) FILTER (text = '') FROM reviews
UNION ALL
SELECT 'checkins', 'malformed_time', count(*), count(*) FILTER (true IN [
    piece IS DISTINCT FROM strftime(try_cast(piece AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
    FOR piece IN string_split_regex(date, ',[ \t\n\v\f\r]*')
])
FROM checkins
UNION ALL
SELECT 'tips', 'empty_text', count(*), count(*) FILTER (text = '') FROM tips
