-- Unpaid debt per utility by months since the billing period (as of January 2025).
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
aged AS (
    SELECT *, (2025 * 12 + 0) - (year(pay_period) * 12 + month(pay_period) - 1) AS age
    FROM counted WHERE pay_date IS NULL
)
SELECT util_name,
       CASE WHEN age <= 1 THEN '1' WHEN age <= 3 THEN '2-3' WHEN age <= 6 THEN '4-6'
            WHEN age <= 12 THEN '7-12' ELSE '13+' END AS bucket,
       count(*) AS bills, count(DISTINCT apart_id) AS apartments, CAST(sum(amount) AS DECIMAL(31, 4)) AS owed
FROM aged GROUP BY 1, 2
