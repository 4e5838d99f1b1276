-- uses: daily_station_extremes, positions, station_distances
WITH RECURSIVE hot AS (
    SELECT local_day, station_id, max_temperature
    FROM daily_station_extremes JOIN positions USING (station_id)
    WHERE max_temperature >= 32
), reached(local_day, station_id, member, peak) AS (
    SELECT local_day, station_id, station_id, max_temperature FROM hot
    UNION
    SELECT r.local_day, r.station_id, hot.station_id, hot.max_temperature
    FROM reached r
    JOIN station_distances d ON d.station_id = r.member AND d.distance_km <= 15
    JOIN hot ON hot.station_id = d.neighbour_id AND hot.local_day = r.local_day
)
SELECT local_day, station_id, min(member) AS region_id, count(*) AS region_size,
       max(peak) AS region_peak
FROM reached
GROUP BY ALL
