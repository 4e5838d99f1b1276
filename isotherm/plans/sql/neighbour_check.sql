-- uses: neighbour_hours
SELECT station_id, hour_start, own AS mean_temperature, count(*) AS neighbours,
       median(other) AS neighbour_median, round(abs(own - median(other)), 6) > 5 AS suspect
FROM neighbour_hours
GROUP BY station_id, hour_start, own
HAVING count(*) >= 3
