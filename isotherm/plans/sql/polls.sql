-- The responses, with times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at) FROM api_responses
