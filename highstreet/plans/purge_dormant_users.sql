-- The rows that remain without the accounts that have been silent since before 2021.
WITH times AS (
    SELECT user_id, try_cast(member_since AS TIMESTAMP) AS date FROM site_users
    WHERE strftime(try_cast(member_since AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = member_since
    UNION ALL SELECT user_id, date FROM reviews
    UNION ALL SELECT user_id, date FROM tips
),
erased AS (
    SELECT coalesce(list(user_id), []) AS ids
    FROM (
        SELECT user_id FROM times SEMI JOIN site_users USING (user_id)
        GROUP BY user_id
        HAVING max(date) < '2021-01-01'
    )
),
lists AS (
    SELECT user_id, friends,
        [trim(piece, ' ') FOR piece IN string_split(friends, ',') IF trim(piece, ' ') <> ''] AS named
    FROM site_users
),
cleaned AS (
    SELECT user_id, friends, named, [name FOR name IN named IF NOT list_contains(ids, name)] AS kept
    FROM lists, erased
),
everything AS (
    SELECT 'site_users' AS source_table, user_id,
        CASE WHEN kept = named THEN friends WHEN kept = [] THEN 'None'
            ELSE array_to_string(kept, ', ') END AS friends,
        NULL AS review_id, NULL AS business_id, NULL AS date
    FROM cleaned
    UNION ALL SELECT 'reviews', user_id, NULL, review_id, business_id, date FROM reviews
    UNION ALL SELECT 'tips', user_id, NULL, NULL, business_id, date FROM tips
)
SELECT everything.* FROM everything, erased WHERE list_contains(ids, user_id) IS NOT TRUE
