-- Outcome of every listed id, first eligible request in time order settling each bill.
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
),
b AS (SELECT DISTINCT id, apart_id, pay_date FROM bills),
judged AS (
    SELECT el.*, b.apart_id AS bill_apart, b.pay_date AS bill_paid, b.id IS NOT NULL AS known,
           el.bill_id IS NOT NULL AND el.position > min(el.position) OVER (PARTITION BY el.message_id, el.bill_id) AS dup
    FROM el LEFT JOIN b ON b.id = el.bill_id
),
early AS (
    SELECT *, CASE WHEN dup THEN 'duplicate'
                   WHEN bill_id IS NULL OR NOT known THEN 'unknown'
                   WHEN bill_apart <> apart_id THEN 'foreign'
                   WHEN bill_paid IS NOT NULL THEN 'already_paid' END AS e
    FROM judged
),
ranked AS (
    SELECT *, CASE WHEN e IS NULL THEN row_number() OVER (PARTITION BY bill_id, e IS NULL ORDER BY ts, message_id, position) END AS rn
    FROM early
),
outcomes AS (
    SELECT message_id, 204 AS status_code, position, bill_id, pay_day,
           COALESCE(e, CASE WHEN rn = 1 THEN 'settled' ELSE 'already_paid' END) AS outcome
    FROM ranked
    UNION ALL
    SELECT message_id, status_code, NULL, NULL, pay_day, NULL FROM req
    WHERE status_code = 400 OR len(elements) = 0
)
SELECT message_id, CAST(status_code AS INTEGER) AS status_code, CAST(position AS INTEGER) AS position, bill_id, outcome
FROM outcomes
