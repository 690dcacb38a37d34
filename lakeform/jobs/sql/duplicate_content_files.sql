-- Etags carried by the first version of two or more keys.
WITH firsts AS (
  SELECT object_key, min(listed_at) AS first_listed_at, arg_min_null(etag, (listed_at, etag)) AS etag
  FROM landing_listing GROUP BY object_key
)
SELECT etag, list_sort(list(object_key)) AS keys, min(first_listed_at) AS first_listed_at
FROM firsts GROUP BY etag HAVING count(*) >= 2
