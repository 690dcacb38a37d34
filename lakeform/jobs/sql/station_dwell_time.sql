-- Reference result of station_dwell_time over the raw tables.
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
valid AS (SELECT * FROM pings WHERE person_id IS NOT NULL AND time IS NOT NULL), one AS (SELECT person_id, time, arg_min_null(station, (source_key, line_no)) AS station FROM valid WHERE station IS NOT NULL GROUP BY 1, 2),
seq AS (SELECT *, lag(station) OVER (PARTITION BY person_id ORDER BY time) AS prev_station FROM one),
v AS (SELECT *, sum(CASE WHEN prev_station IS NOT DISTINCT FROM station THEN 0 ELSE 1 END) OVER (PARTITION BY person_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM seq)
SELECT person_id, any_value(station) AS station, min(time) AS visit_start, max(time) AS visit_end, CAST(epoch(max(time)) - epoch(min(time)) AS BIGINT) AS seconds, count(*) AS pings FROM v GROUP BY person_id, visit
