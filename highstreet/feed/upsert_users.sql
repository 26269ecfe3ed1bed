-- The last delivered record of each user, and the exported rows of all other users.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
winners AS (
    SELECT DISTINCT ON (user_id) doc ->> 'user_id' AS user_id, doc, line_id
    FROM parsed
    WHERE dataset = 'user' AND json_type(doc, 'user_id') = 'VARCHAR'
    ORDER BY user_id, delivered_at DESC, line_id DESC
)
SELECT user_id, name, member_since, review_count, fans, elite, NULL::BIGINT AS source_line_id
FROM site_users ANTI JOIN winners USING (user_id)
WHERE user_id IS NOT NULL
UNION ALL
SELECT user_id, doc ->> 'name', doc ->> 'member_since',
    if(json_type(doc, 'review_count') LIKE '%INT', try_cast(doc ->> 'review_count' AS INT), NULL),
    if(json_type(doc, 'fans') LIKE '%INT', try_cast(doc ->> 'fans' AS INT), NULL),
    doc ->> 'elite', line_id
FROM winners
