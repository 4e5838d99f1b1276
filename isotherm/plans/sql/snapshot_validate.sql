-- uses: response_triage
SELECT poll_id, verdict = 'accepted' AS valid
FROM response_triage
WHERE verdict IN ('accepted', 'broken')
