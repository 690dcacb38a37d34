-- Reference result of device_daily_distance over the raw tables.
WITH pings AS (
  SELECT trim(person_id, ' ') AS person_id,
    CASE WHEN regexp_full_match(trim(time, ' '), '[0-9]{13}') THEN make_timestamp(CAST(trim(time, ' ') AS BIGINT) * 1000)
         WHEN regexp_full_match(trim(time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(regexp_replace(replace(trim(time, ' '), 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS time,
    (CASE WHEN regexp_full_match(lat, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS lat, (CASE WHEN regexp_full_match(lon, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_replace(lon, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END) AS lon,
    (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(trim(battery, ' '), '%$', ''), '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(regexp_replace(trim(battery, ' '), '%$', ''), '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(regexp_replace(trim(battery, ' '), '%$', ''), '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) >= 0 THEN (CASE WHEN regexp_full_match(regexp_replace(trim(battery, ' '), '%$', ''), '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') THEN TRY_CAST(regexp_extract(regexp_replace(trim(battery, ' '), '%$', ''), '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || regexp_extract(regexp_replace(trim(battery, ' '), '%$', ''), '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END) END) AS battery,
    nullif(upper(trim(current_station, ' ')), '') AS station, source_key, line_no
  FROM device_pings
),
valid AS (SELECT * FROM pings WHERE person_id IS NOT NULL AND time IS NOT NULL), one AS (SELECT person_id, time, arg_min_null(lat, (source_key, line_no)) AS lat, arg_min_null(lon, (source_key, line_no)) AS lon FROM valid WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 GROUP BY 1, 2),
l AS (SELECT person_id, CAST(time AS DATE) AS day, radians(lag(lat) OVER w) AS la1, radians(lag(lon) OVER w) AS lo1, radians(lat) AS la2, radians(lon) AS lo2 FROM one WINDOW w AS (PARTITION BY person_id ORDER BY time))
SELECT person_id, day, coalesce(sum(2 * 6371.0088 * asin(sqrt(pow(sin((la2 - la1) / 2), 2) + cos(la1) * cos(la2) * pow(sin((lo2 - lo1) / 2), 2)))), 0.0) AS km, count(*) AS pings FROM l GROUP BY 1, 2
