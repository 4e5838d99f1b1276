-- Each poll with its body as `doc`, if it was answered with one JSON object.
-- uses: polls
SELECT * EXCLUDE (body),
       CASE WHEN status_code = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END
       END AS doc
FROM polls
