-- Each reading with the next one of its station.
-- uses: readings
SELECT *, lead("timestamp") OVER series AS next_at, lead(temperature) OVER series AS next_value
FROM readings
WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp")
