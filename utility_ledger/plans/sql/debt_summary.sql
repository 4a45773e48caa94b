-- Owed amount, bill count, period span and debt age per owned apartment, utility and provider.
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
SELECT apart_id, util_name, company_name,
       CAST(sum(amount) AS DECIMAL(31, 4)) AS owed, count(*) AS bills,
       min(pay_period) AS oldest_period, max(pay_period) AS newest_period,
       CAST(date_diff('day', min(pay_period), DATE '2025-01-01') AS INTEGER) AS debt_days
FROM counted WHERE pay_date IS NULL
GROUP BY apart_id, util_name, company_name
