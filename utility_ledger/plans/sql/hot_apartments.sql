-- The ten apartments sending the most answerable requests, and their share of them.
WITH m AS (
    SELECT DISTINCT message_id, kind, CASE WHEN json_valid(body) THEN body END AS j
    FROM queue_messages WHERE kind IN ('utils', 'histories', 'payments')
),
a AS (
    SELECT trim(json_extract_string(j, '$.path_params.apartment_id')) AS apt FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.request_body') = 'OBJECT'
      AND json_type(j, '$.request_body.queue_name') = 'VARCHAR'
),
n AS (
    SELECT apart_id, count(*) AS messages
    FROM (SELECT CASE WHEN regexp_full_match(apt, '[0-9]+') THEN TRY_CAST(apt AS BIGINT) END AS apart_id FROM a)
    WHERE apart_id IS NOT NULL GROUP BY apart_id
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, apart_id) AS INTEGER) AS rank, apart_id, messages,
       CAST(messages AS DOUBLE) / CAST((SELECT sum(messages) FROM n) AS DOUBLE) AS share
FROM n ORDER BY messages DESC, apart_id LIMIT 10
