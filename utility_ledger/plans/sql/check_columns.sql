-- Ledger rows with nulls in required columns or text over the declared limits.
SELECT DISTINCT table_name, rule, row_id FROM (
    SELECT 'users' AS table_name, 'null_id' AS rule, id AS row_id FROM users WHERE id IS NULL
    UNION ALL SELECT 'users', 'null_first_name', id FROM users WHERE first_name IS NULL
    UNION ALL SELECT 'users', 'null_last_name', id FROM users WHERE last_name IS NULL
    UNION ALL SELECT 'users', 'null_phone_num', id FROM users WHERE phone_num IS NULL
    UNION ALL SELECT 'users', 'long_first_name', id FROM users WHERE length(first_name) > 64
    UNION ALL SELECT 'users', 'long_last_name', id FROM users WHERE length(last_name) > 64
    UNION ALL SELECT 'users', 'long_phone_num', id FROM users WHERE length(phone_num) > 64
    UNION ALL SELECT 'apartments', 'null_id', id FROM apartments WHERE id IS NULL
    UNION ALL SELECT 'apartments', 'null_country', id FROM apartments WHERE country IS NULL
    UNION ALL SELECT 'apartments', 'null_city', id FROM apartments WHERE city IS NULL
    UNION ALL SELECT 'apartments', 'null_street', id FROM apartments WHERE street IS NULL
    UNION ALL SELECT 'apartments', 'null_building', id FROM apartments WHERE building IS NULL
    UNION ALL SELECT 'apartments', 'null_apartment', id FROM apartments WHERE apartment IS NULL
    UNION ALL SELECT 'apartments', 'long_country', id FROM apartments WHERE length(country) > 100
    UNION ALL SELECT 'apartments', 'long_city', id FROM apartments WHERE length(city) > 100
    UNION ALL SELECT 'apartments', 'long_street', id FROM apartments WHERE length(street) > 100
    UNION ALL SELECT 'apartments', 'long_building', id FROM apartments WHERE length(building) > 10
    UNION ALL SELECT 'apartments', 'long_apartment', id FROM apartments WHERE length(apartment) > 10
    UNION ALL SELECT 'ownerships', 'null_id', id FROM ownerships WHERE id IS NULL
    UNION ALL SELECT 'ownerships', 'null_user_id', id FROM ownerships WHERE user_id IS NULL
    UNION ALL SELECT 'ownerships', 'null_apart_id', id FROM ownerships WHERE apart_id IS NULL
    UNION ALL SELECT 'utilities', 'null_id', id FROM utilities WHERE id IS NULL
    UNION ALL SELECT 'utilities', 'null_util_name', id FROM utilities WHERE util_name IS NULL
    UNION ALL SELECT 'utilities', 'null_company_name', id FROM utilities WHERE company_name IS NULL
    UNION ALL SELECT 'utilities', 'null_start_date', id FROM utilities WHERE start_date IS NULL
    UNION ALL SELECT 'utilities', 'null_price_per_unit', id FROM utilities WHERE price_per_unit IS NULL
    UNION ALL SELECT 'utilities', 'long_util_name', id FROM utilities WHERE length(util_name) > 100
    UNION ALL SELECT 'utilities', 'long_company_name', id FROM utilities WHERE length(company_name) > 100
    UNION ALL SELECT 'bills', 'null_id', id FROM bills WHERE id IS NULL
    UNION ALL SELECT 'bills', 'null_util_id', id FROM bills WHERE util_id IS NULL
    UNION ALL SELECT 'bills', 'null_apart_id', id FROM bills WHERE apart_id IS NULL
    UNION ALL SELECT 'bills', 'null_pay_period', id FROM bills WHERE pay_period IS NULL
    UNION ALL SELECT 'bills', 'null_value', id FROM bills WHERE value IS NULL
) v
