-- Apartments without a valid owner that have unpaid priced bills.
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
)
SELECT a.id AS apart_id, count(*) AS bills, CAST(sum(p.amount) AS DECIMAL(31, 4)) AS owed
FROM apartments a JOIN priced p ON p.apart_id = a.id
WHERE a.id NOT IN (SELECT apart_id FROM owned) AND p.pay_date IS NULL AND p.value IS NOT NULL
GROUP BY a.id
