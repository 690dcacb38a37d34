-- Keys with no listing before 2024-04-01, with their earliest listing time and its etag.
WITH firsts AS (
  SELECT object_key, min(listed_at) AS first_listed_at, arg_min_null(etag, (listed_at, etag)) AS first_etag
  FROM landing_listing GROUP BY object_key
)
SELECT * FROM firsts
WHERE object_key NOT IN (SELECT object_key FROM landing_listing WHERE listed_at < TIMESTAMP '2024-04-01 00:00:00')
