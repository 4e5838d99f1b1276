-- The two means of every hour that stations within 15 km of each other share.
-- uses: station_distances, hourly_means
SELECT d.*, a.hour_start, a.mean AS own, b.mean AS other
FROM station_distances d
JOIN hourly_means a ON a.station_id = d.station_id
JOIN hourly_means b ON b.station_id = d.neighbour_id AND b.hour_start = a.hour_start
WHERE distance_km <= 15
