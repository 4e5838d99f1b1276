-- uses: current_readings
SELECT poll_id, pos, station_id,
       if(published, 'borrowed', 'poll_lost') AS outcome,
       if(published, donor.station_id, NULL) AS donor_id,
       if(published, donor.name, NULL) AS name,
       if(published, donor.latitude, NULL) AS latitude,
       if(published, donor.longitude, NULL) AS longitude
FROM current_readings
WHERE station_pos IS NULL
