-- The 100 owned apartments owing the most.
WITH b AS (SELECT DISTINCT * FROM bills),
owned AS (
    SELECT a.id AS apart_id FROM apartments a
    WHERE a.id IN (SELECT o.apart_id FROM ownerships o JOIN users u ON u.id = o.user_id)
),
priced AS (
    SELECT b.*, t.util_name, t.company_name, t.price_per_unit,
           CAST(b.value AS DECIMAL(20, 2)) * CAST(t.price_per_unit AS DECIMAL(12, 2)) AS amount
    FROM b JOIN utilities t ON t.id = b.util_id
),
counted AS (
    SELECT * FROM priced WHERE value IS NOT NULL AND apart_id IN (SELECT apart_id FROM owned)
),
owing AS (SELECT apart_id, sum(amount) AS owed FROM counted WHERE pay_date IS NULL GROUP BY apart_id)
SELECT CAST(row_number() OVER (ORDER BY owed DESC, apart_id) AS INTEGER) AS rank, apart_id,
       CAST(owed AS DECIMAL(31, 4)) AS owed
FROM owing WHERE owed > 0
ORDER BY owed DESC, apart_id
LIMIT 100
