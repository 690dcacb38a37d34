-- One row per listed key: folder, file name, marker flag, first/last listing, distinct etags, latest size.
SELECT
  object_key,
  CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS folder,
  regexp_extract(object_key, '[^/]*$') AS file_name,
  ends_with(object_key, '/') AS is_marker,
  min(listed_at) AS first_listed_at,
  max(listed_at) AS last_listed_at,
  count(DISTINCT etag) AS versions,
  arg_max_null(size_bytes, (listed_at, size_bytes)) AS latest_size
FROM landing_listing
GROUP BY object_key
