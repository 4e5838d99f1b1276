-- uses: listed_stations
SELECT * EXCLUDE (has_id, described) FROM listed_stations
