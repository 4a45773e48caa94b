-- Typed bill fields of every distinct upload line, with the names of the fields that failed.
WITH l AS (SELECT DISTINCT * FROM bill_uploads),
t AS (
    SELECT batch_file, line_no,
           regexp_replace(util_id, '^[ \t]+|[ \t]+$', '', 'g') AS u,
           regexp_replace(apart_id, '^[ \t]+|[ \t]+$', '', 'g') AS a,
           regexp_replace(pay_period, '^[ \t]+|[ \t]+$', '', 'g') AS p,
           regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS v,
           regexp_replace(pay_date, '^[ \t]+|[ \t]+$', '', 'g') AS d
    FROM l
),
c AS (
    SELECT batch_file, line_no,
           CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS util_id,
           CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS apart_id,
           CASE WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                THEN TRY_CAST(substr(p, 1, 10) AS DATE) END AS pay_period,
           CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]{0,2})?')
                THEN TRY_CAST(rtrim(v, '.') AS DECIMAL(10, 2)) END AS value,
           CASE WHEN d IS NOT NULL AND d <> '' AND regexp_full_match(d, '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(d AS DATE) END AS pay_date,
           d IS NULL OR d = '' AS blank_pay
    FROM t
),
coerced AS (
    SELECT batch_file, line_no, util_id, apart_id, pay_period, value, pay_date,
           list_filter([CASE WHEN util_id IS NULL THEN 'bad_util_id' END,
                        CASE WHEN apart_id IS NULL THEN 'bad_apart_id' END,
                        CASE WHEN pay_period IS NULL THEN 'bad_period' END,
                        CASE WHEN value IS NULL THEN 'bad_value' END,
                        CASE WHEN pay_date IS NULL AND NOT blank_pay THEN 'bad_pay_date' END],
                       lambda x: x IS NOT NULL) AS errors
    FROM c
)
SELECT * FROM coerced
