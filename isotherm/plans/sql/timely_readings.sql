-- Per station and timestamp, the highest plausible temperature among timely messages.
-- uses: timely_messages
SELECT station_id, "timestamp", max(temperature) AS temperature
FROM timely_messages
WHERE temperature BETWEEN -50 AND 60
GROUP BY ALL
