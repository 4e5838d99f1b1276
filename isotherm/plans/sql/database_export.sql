-- uses: stored
SELECT id, station_id, name, latitude, longitude, temperature,
       date_trunc('millisecond', "timestamp") AS "timestamp"
FROM stored
WHERE regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
