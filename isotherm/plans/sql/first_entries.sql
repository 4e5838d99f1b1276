-- The first catalogue entry of each station id in each poll.
-- uses: listed_stations
SELECT poll_id, feed_id, polled_at, station_id, name, latitude, longitude
FROM listed_stations
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY pos) = 1
