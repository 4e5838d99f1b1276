-- uses: polls, response_triage, first_entries, station_lookup
WITH listed AS (
    SELECT poll_id, station_id, true AS is_listed
    FROM first_entries JOIN response_triage USING (poll_id)
    WHERE verdict = 'accepted'
), measured AS (
    SELECT DISTINCT poll_id, station_id, true AS is_measured
    FROM station_lookup
    WHERE station_id IS NOT NULL AND temperature IS NOT NULL
)
SELECT feed_id, station_id, CAST(polled_at + INTERVAL 8 HOUR AS DATE) AS local_day,
       count(*) FILTER (is_listed AND is_measured) AS reporting_polls,
       count(*) FILTER (is_measured IS NULL) AS silent_polls,
       count(*) FILTER (is_listed IS NULL) AS unlisted_polls
FROM listed FULL JOIN measured USING (poll_id, station_id) JOIN polls USING (poll_id)
GROUP BY ALL
