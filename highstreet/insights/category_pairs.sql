-- Categories that share a business, and how much more often than by chance.
WITH categorized AS (
    SELECT DISTINCT business_id, category
    FROM businesses, unnest(string_split(lower(categories), ', ')) AS piece(category)
    WHERE business_id IS NOT NULL AND category <> ''
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS total FROM categorized
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_count,
    a.total AS count_a, b.total AS count_b,
    count(*) * (SELECT count(DISTINCT business_id) FROM categorized) / (a.total * b.total) AS lift
FROM counted a JOIN counted b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category, a.total, b.total
