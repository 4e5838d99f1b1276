-- Per station and timestamp, the highest plausible temperature.
-- uses: stored
SELECT station_id, "timestamp", local_day, max(temperature) AS temperature
FROM stored
WHERE station_id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature BETWEEN -50 AND 60
  -- Parquet statistics leave NaN out, so DuckDB may take the range check for granted.
  AND NOT isnan(temperature)
GROUP BY ALL
