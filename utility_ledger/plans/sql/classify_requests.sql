-- Reply status and reason of every distinct request message, decoded with DuckDB's JSON functions.
WITH m AS (
    SELECT DISTINCT message_id, kind, CASE WHEN json_valid(body) THEN body END AS j
    FROM queue_messages WHERE kind IN ('utils', 'histories', 'payments')
),
owned AS (
    SELECT a.id AS apart_id FROM apartments a
    WHERE a.id IN (SELECT o.apart_id FROM ownerships o JOIN users u ON u.id = o.user_id)
),
f AS (
    SELECT message_id, kind,
           COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.request_body') = 'OBJECT', false) AS readable,
           COALESCE(json_type(j, '$.request_body.queue_name') = 'VARCHAR', false) AS has_queue,
           trim(json_extract_string(j, '$.path_params.apartment_id')) AS apt,
           json_type(j, '$.request_body.date_up') IS NOT NULL AS has_up,
           json_type(j, '$.request_body.date_down') IS NOT NULL AS has_down,
           json_extract_string(j, '$.request_body.date_up') AS up,
           json_extract_string(j, '$.request_body.date_down') AS down,
           COALESCE(json_type(j, '$.request_body.bills_id') = 'ARRAY', false) AS is_list,
           json_extract(j, '$.request_body.bills_id[*]') AS elements
    FROM m
),
g AS (
    SELECT *,
           CASE WHEN regexp_full_match(apt, '[0-9]+') THEN TRY_CAST(apt AS BIGINT) END AS apart_id,
           is_list AND COALESCE(list_bool_and(list_transform(elements, lambda e:
               json_type(e) = 'NULL'
               OR (json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL)
               OR (json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '[0-9]+')
                   AND TRY_CAST(json_extract_string(e, '$') AS BIGINT) IS NOT NULL))), true) AS bills_valid
    FROM f
),
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(up, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN CAST(string_split(replace(replace(up, ' ', '-'), ':', '-'), '-') AS INTEGER[]) END AS uv,
           CASE WHEN regexp_full_match(down, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN CAST(string_split(replace(replace(down, ' ', '-'), ':', '-'), '-') AS INTEGER[]) END AS dv
    FROM g
),
parsed AS (
    SELECT *,
           [CASE
               WHEN up IS NULL OR up = '' THEN true
               WHEN NOT regexp_full_match(up, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN false
               ELSE uv[1] >= 1 AND uv[2] BETWEEN 1 AND 12 AND uv[4] < 24 AND uv[5] < 60 AND uv[6] < 60
                    AND uv[3] BETWEEN 1 AND CASE
                        WHEN uv[2] = 2 THEN CASE WHEN (uv[1] % 4 = 0 AND uv[1] % 100 <> 0) OR uv[1] % 400 = 0
                                                 THEN 29 ELSE 28 END
                        WHEN uv[2] IN (4, 6, 9, 11) THEN 30 ELSE 31 END
           END,
            CASE
               WHEN down IS NULL OR down = '' THEN true
               WHEN NOT regexp_full_match(down, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN false
               ELSE dv[1] >= 1 AND dv[2] BETWEEN 1 AND 12 AND dv[4] < 24 AND dv[5] < 60 AND dv[6] < 60
                    AND dv[3] BETWEEN 1 AND CASE
                        WHEN dv[2] = 2 THEN CASE WHEN (dv[1] % 4 = 0 AND dv[1] % 100 <> 0) OR dv[1] % 400 = 0
                                                 THEN 29 ELSE 28 END
                        WHEN dv[2] IN (4, 6, 9, 11) THEN 30 ELSE 31 END
           END] AS cursor_ok
    FROM split
)
SELECT message_id, kind,
       CAST(CASE
           WHEN NOT (readable AND has_queue) THEN NULL
           WHEN apart_id IS NULL THEN 400
           WHEN kind = 'histories' AND (NOT has_up OR NOT has_down OR NOT cursor_ok[1] OR NOT cursor_ok[2]
                                        OR apart_id NOT IN (SELECT apart_id FROM owned)) THEN 400
           WHEN kind = 'histories' THEN 200
           WHEN kind = 'payments' AND NOT bills_valid THEN 400
           WHEN kind = 'payments' THEN 204
           WHEN apart_id NOT IN (SELECT apart_id FROM owned) THEN 500
           ELSE 200 END AS INTEGER) AS status_code,
       CASE
           WHEN NOT (readable AND has_queue) THEN 'unreadable'
           WHEN apart_id IS NULL THEN 'bad_apartment_id'
           WHEN kind = 'histories' AND (NOT has_up OR NOT has_down) THEN 'missing_cursor'
           WHEN kind = 'histories' AND (NOT cursor_ok[1] OR NOT cursor_ok[2]) THEN 'bad_cursor'
           WHEN kind = 'histories' AND apart_id NOT IN (SELECT apart_id FROM owned) THEN 'no_bounds'
           WHEN kind = 'payments' AND NOT bills_valid THEN 'bad_bills_id'
           WHEN kind = 'utils' AND apart_id NOT IN (SELECT apart_id FROM owned) THEN 'no_snapshot'
       END AS reason
FROM parsed
