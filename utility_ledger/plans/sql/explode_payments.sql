-- One dated row per listed id of every accepted payment request.
WITH m AS (
    SELECT DISTINCT message_id, kind, ts, CASE WHEN json_valid(body) THEN body END AS j
    FROM queue_messages WHERE kind = 'payments'
),
f AS (
    SELECT message_id, ts, CAST(timezone('UTC', ts) AS DATE) AS pay_day,
           trim(json_extract_string(j, '$.path_params.apartment_id')) AS apt,
           COALESCE(json_type(j, '$.request_body.bills_id') = 'ARRAY', false) AS is_list,
           json_extract(j, '$.request_body.bills_id[*]') AS elements
    FROM m
    WHERE COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.request_body') = 'OBJECT'
                   AND json_type(j, '$.request_body.queue_name') = 'VARCHAR', false)
),
r AS (
    SELECT *,
           CASE WHEN regexp_full_match(apt, '[0-9]+') THEN TRY_CAST(apt AS BIGINT) END AS apart_id,
           is_list AND COALESCE(list_bool_and(list_transform(elements, lambda e:
               json_type(e) = 'NULL'
               OR (json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL)
               OR (json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '[0-9]+')
                   AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL))), true) AS bills_valid
    FROM f
),
req AS (
    SELECT *, CASE WHEN apart_id IS NOT NULL AND bills_valid THEN 204 ELSE 400 END AS status_code FROM r
),
el AS (
    SELECT message_id, ts, pay_day, apart_id, CAST(pos - 1 AS INTEGER) AS position,
           TRY_CAST(json_extract_string(elements[pos], '$') AS BIGINT) AS bill_id
    FROM req, range(1, len(elements) + 1) t(pos)
    WHERE status_code = 204
)
SELECT message_id, position, bill_id, apart_id, pay_day FROM el
