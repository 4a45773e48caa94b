-- Consecutive ids for distinct upload lines in (batch_file, line_no) order, after the highest bill id.
WITH l AS (SELECT DISTINCT batch_file, line_no FROM bill_uploads)
SELECT batch_file, line_no,
       CAST(greatest(99, COALESCE((SELECT max(id) FROM bills), 99))
            + row_number() OVER (ORDER BY batch_file, line_no) AS BIGINT) AS id
FROM l
