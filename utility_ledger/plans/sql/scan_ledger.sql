-- Rows read, distinct ids and repeated rows of the five ledger tables.
SELECT 'users' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_rows FROM users
UNION ALL
SELECT 'apartments', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM apartments)) FROM apartments
UNION ALL
SELECT 'ownerships', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ownerships)) FROM ownerships
UNION ALL
SELECT 'utilities', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM utilities)) FROM utilities
UNION ALL
SELECT 'bills', count(*), count(DISTINCT id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bills)) FROM bills
