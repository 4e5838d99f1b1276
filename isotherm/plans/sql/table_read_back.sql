-- uses: stored
SELECT * EXCLUDE (local_day) FROM stored
