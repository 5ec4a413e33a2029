SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts
FROM tweet GROUP BY 1
