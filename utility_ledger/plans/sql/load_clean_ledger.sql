WITH u0 AS (
    SELECT *, CASE WHEN id IS NULL OR first_name IS NULL OR last_name IS NULL OR phone_num IS NULL THEN 'null'
        WHEN greatest(length(first_name), length(last_name), length(phone_num)) > 64 THEN 'long' END AS early
    FROM (SELECT DISTINCT * FROM users)
), u AS (
    SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY phone_num, early ORDER BY id) > 1 THEN 'duplicate' END AS reason FROM u0
), a0 AS (
    SELECT *, CASE WHEN id IS NULL OR country IS NULL OR city IS NULL OR street IS NULL OR building IS NULL OR apartment IS NULL THEN 'null'
        WHEN greatest(length(country), length(city), length(street)) > 100 OR greatest(length(building), length(apartment)) > 10 THEN 'long' END AS early
    FROM (SELECT DISTINCT * FROM apartments)
), a AS (
    SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY country, city, street, building, apartment, early ORDER BY id) > 1 THEN 'duplicate' END AS reason FROM a0
), t AS (
    SELECT *, CASE WHEN id IS NULL OR util_name IS NULL OR company_name IS NULL OR start_date IS NULL OR price_per_unit IS NULL THEN 'null'
        WHEN greatest(length(util_name), length(company_name)) > 100 THEN 'long' END AS reason
    FROM (SELECT DISTINCT * FROM utilities)
), o0 AS (
    SELECT *, CASE WHEN id IS NULL OR user_id IS NULL OR apart_id IS NULL THEN 'null'
        WHEN user_id NOT IN (SELECT id FROM u WHERE reason IS NULL) OR apart_id NOT IN (SELECT id FROM a WHERE reason IS NULL) THEN 'orphan' END AS early
    FROM (SELECT DISTINCT * FROM ownerships)
), o AS (
    SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY user_id, apart_id, early ORDER BY id) > 1 THEN 'duplicate' END AS reason FROM o0
), b0 AS (
    SELECT *, CASE WHEN id IS NULL OR util_id IS NULL OR apart_id IS NULL OR pay_period IS NULL OR value IS NULL THEN 'null'
        WHEN util_id NOT IN (SELECT id FROM t WHERE reason IS NULL) OR apart_id NOT IN (SELECT id FROM a WHERE reason IS NULL) THEN 'orphan' END AS early
    FROM (SELECT DISTINCT * FROM bills)
), b AS (
    SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN row_number() OVER (PARTITION BY util_id, apart_id, pay_period, early ORDER BY id) > 1 THEN 'duplicate' END AS reason FROM b0
)
SELECT 'users' AS table_name, id AS row_id, reason FROM u WHERE reason IS NOT NULL
UNION ALL SELECT 'apartments', id, reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'utilities', id, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT 'ownerships', id, reason FROM o WHERE reason IS NOT NULL
UNION ALL SELECT 'bills', id, reason FROM b WHERE reason IS NOT NULL
