-- Every distinct listing, and whether the friend exists and lists the user in turn.
WITH users AS (
    SELECT DISTINCT user_id FROM site_users WHERE user_id IS NOT NULL
),
listings AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM site_users)
    WHERE friend_id NOT IN ('', 'None') AND friend_id <> user_id
)
SELECT user_id, friend_id, friend_id IN (SELECT user_id FROM users) AS is_known,
    EXISTS (FROM listings WHERE user_id = own.friend_id AND friend_id = own.user_id) AS is_mutual
FROM listings own
