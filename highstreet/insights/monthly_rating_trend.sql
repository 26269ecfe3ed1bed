-- Each business's monthly, trailing and lifetime mean rating.
WITH monthly AS (
    SELECT business_id, date_trunc('month', date)::DATE AS month_start, count(*) AS rating_count,
        sum(stars) AS total
    FROM reviews
    WHERE stars BETWEEN 1 AND 5 AND business_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT business_id, month_start, rating_count, total / rating_count AS mean_stars,
    sum(total) OVER recent / sum(rating_count) OVER recent AS trailing_mean,
    sum(total) OVER lifetime / sum(rating_count) OVER lifetime AS lifetime_mean
FROM monthly
WINDOW lifetime AS (PARTITION BY business_id ORDER BY month_start),
    recent AS (PARTITION BY business_id ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
