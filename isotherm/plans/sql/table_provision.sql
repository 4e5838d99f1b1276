SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS ordinal,
       unnest(['id', 'station_id', 'name', 'latitude', 'longitude', 'temperature', 'timestamp'])
           AS column_name,
       unnest(['string', 'string', 'string', 'double', 'double', 'double', 'timestamp'])
           AS data_type,
       count(*) AS table_rows,
       unnest([count(id), count(station_id), count(name), count(latitude), count(longitude),
               count(temperature), count("timestamp")]) AS filled_rows
FROM stored_readings
