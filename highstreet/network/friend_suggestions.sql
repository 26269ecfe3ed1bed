-- The ten strangers with whom each user shares the most confirmed friends.
WITH listings AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM site_users)
    WHERE friend_id NOT IN ('', 'None') AND friend_id <> user_id
),
confirmed AS (
    SELECT user_id, friend_id FROM listings INTERSECT SELECT friend_id, user_id FROM listings
),
shared AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS common_friends
    FROM confirmed a JOIN confirmed b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, friend_id))::INT
        AS position,
    friend_id AS suggested_id, common_friends
FROM shared ANTI JOIN confirmed USING (user_id, friend_id)
QUALIFY position <= 10
