-- Ledger rows whose references point at no row.
SELECT DISTINCT 'ownerships' AS table_name, 'orphan_user_id' AS rule, id AS row_id FROM ownerships
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'ownerships', 'orphan_apart_id', id FROM ownerships
WHERE apart_id IS NOT NULL AND apart_id NOT IN (SELECT id FROM apartments WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'bills', 'orphan_util_id', id FROM bills
WHERE util_id IS NOT NULL AND util_id NOT IN (SELECT id FROM utilities WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'bills', 'orphan_apart_id', id FROM bills
WHERE apart_id IS NOT NULL AND apart_id NOT IN (SELECT id FROM apartments WHERE id IS NOT NULL)
