-- uses: timely_messages
SELECT DISTINCT station_id, "timestamp", temperature FROM timely_messages
