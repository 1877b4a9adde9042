SELECT language,
       CAST(sum(watched_percentage) // nullif(count(watched_percentage), 0) AS BIGINT) AS avg_demo_watched_percentage
FROM demos GROUP BY language
