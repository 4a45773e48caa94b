-- Request messages that cannot be answered, with the first reason they fail.
WITH m AS (
    SELECT DISTINCT message_id, kind, ts, CASE WHEN json_valid(body) THEN body END AS j
    FROM queue_messages WHERE kind IN ('utils', 'histories', 'payments')
)
SELECT message_id, kind, ts,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN COALESCE(json_type(j, '$.request_body'), '') <> 'OBJECT' THEN 'no_request_body'
            ELSE 'no_queue_name' END AS reason
FROM m
WHERE NOT COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.request_body') = 'OBJECT'
                   AND json_type(j, '$.request_body.queue_name') = 'VARCHAR', false)
