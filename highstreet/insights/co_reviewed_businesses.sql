-- The ten businesses whose set of authors is most like that of each business.
WITH audiences AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM reviews)
    WHERE business_id IS NOT NULL AND user_id IS NOT NULL
),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id))::INT
        AS position,
    other_id, shared_users, similarity
FROM pairs
QUALIFY position <= 10
