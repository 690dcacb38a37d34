-- Device pings projected to the contract columns.
SELECT source_key, line_no, "person_id" AS "person_id", "time" AS "time", "lat" AS "lat", "lon" AS "lon", "battery" AS "battery", "current_station" AS "current_station" FROM device_pings
