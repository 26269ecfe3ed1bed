-- Each user's friends, and the pairs of them who are friends of each other.
WITH users AS (
    SELECT DISTINCT user_id FROM site_users WHERE user_id IS NOT NULL
),
listings AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM site_users)
    WHERE friend_id NOT IN ('', 'None') AND friend_id <> user_id
),
links AS (
    SELECT * FROM listings WHERE friend_id IN (SELECT user_id FROM users)
),
friendships AS (
    SELECT user_id, friend_id FROM links UNION SELECT friend_id, user_id FROM links
),
degrees AS (
    SELECT user_id, count(friend_id) AS friend_count
    FROM users LEFT JOIN friendships USING (user_id)
    GROUP BY ALL
),
closed AS (
    SELECT a.user_id, count(*) AS triangles
    FROM friendships a JOIN friendships b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
    JOIN friendships c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
    GROUP BY ALL
)
SELECT user_id, friend_count, coalesce(triangles, 0) AS triangle_count,
    coalesce(triangles / (friend_count * (friend_count - 1) / 2), 0) AS clustering
FROM degrees LEFT JOIN closed USING (user_id)
