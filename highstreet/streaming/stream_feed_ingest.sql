-- The accepted, rejected and blank lines of each dataset and delivery.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM feed_lines
),
judged AS (
    SELECT dataset, delivered_at,
        list_filter(['business_id', 'user_id', 'review_id'], lambda id:
            json_type(doc, '$.' || id) = 'VARCHAR' AND (doc ->> ('$.' || id)) <> '') AS ids,
        CASE
            WHEN regexp_full_match(line, '[\s\v]*') THEN 'blank'
            WHEN list_has_all(ids, CASE dataset
                WHEN 'business' THEN ['business_id']
                WHEN 'checkin' THEN ['business_id']
                WHEN 'user' THEN ['user_id']
                WHEN 'tip' THEN ['business_id', 'user_id']
                WHEN 'review' THEN ['business_id', 'user_id', 'review_id']
            END) THEN 'accepted'
            ELSE 'rejected'
        END AS outcome
    FROM parsed
)
SELECT dataset, delivered_at, count(*) FILTER (outcome = 'accepted') AS accepted_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines
FROM judged
GROUP BY ALL
