-- Unpaid debt per country and city.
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
SELECT a.country, a.city, CAST(sum(c.amount) AS DECIMAL(31, 4)) AS owed, count(*) AS bills,
       count(DISTINCT c.apart_id) AS apartments
FROM counted c JOIN apartments a ON a.id = c.apart_id
WHERE c.pay_date IS NULL
GROUP BY a.country, a.city
