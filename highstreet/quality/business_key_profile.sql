-- The rows and the distinct ids of the businesses.
SELECT count(*) AS total_rows, count(DISTINCT business_id) AS distinct_business_id_count
FROM businesses
