-- uses: first_entries
WITH marked AS (
    SELECT *, struct_pack(name, latitude, longitude) IS DISTINCT FROM
              lag(struct_pack(name, latitude, longitude))
                  OVER (PARTITION BY station_id ORDER BY polled_at, poll_id) AS starts
    FROM first_entries
    WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), numbered AS (
    SELECT *, CAST(count(*) FILTER (starts)
                  OVER (PARTITION BY station_id ORDER BY polled_at, poll_id) AS INTEGER) AS version
    FROM marked
)
SELECT station_id, version, name, latitude, longitude, min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
       count(*) AS polls
FROM numbered
GROUP BY station_id, version, name, latitude, longitude
