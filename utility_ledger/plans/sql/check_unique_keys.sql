-- Ledger rows that break a primary or unique key.
SELECT 'users' AS table_name, 'duplicate_id' AS rule, id AS row_id FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'apartments', 'duplicate_id', id FROM apartments GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ownerships', 'duplicate_id', id FROM ownerships GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'utilities', 'duplicate_id', id FROM utilities GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bills', 'duplicate_id', id FROM bills GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'users', 'duplicate_phone', u.id FROM users u
WHERE u.phone_num IS NOT NULL
  AND EXISTS (SELECT 1 FROM users v WHERE v.phone_num = u.phone_num AND v.id <> u.id)
UNION ALL
SELECT DISTINCT 'apartments', 'duplicate_address', a.id FROM apartments a
WHERE EXISTS (SELECT 1 FROM apartments x WHERE x.id <> a.id AND x.country = a.country AND x.city = a.city
              AND x.street = a.street AND x.building = a.building AND x.apartment = a.apartment)
UNION ALL
SELECT DISTINCT 'bills', 'duplicate_bill_key', b.id FROM bills b
WHERE EXISTS (SELECT 1 FROM bills x WHERE x.id <> b.id AND x.util_id = b.util_id AND x.apart_id = b.apart_id
              AND x.pay_period = b.pay_period)
UNION ALL
SELECT DISTINCT 'ownerships', 'duplicate_ownership', o.id FROM ownerships o
WHERE EXISTS (SELECT 1 FROM ownerships x WHERE x.id <> o.id AND x.user_id = o.user_id AND x.apart_id = o.apart_id)
