-- Billed and paid amounts per billing period and utility.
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
SELECT pay_period, util_name, count(*) AS bills, count(pay_date) AS paid_bills,
       CAST(sum(amount) AS DECIMAL(31, 4)) AS billed,
       CAST(COALESCE(sum(amount) FILTER (WHERE pay_date IS NOT NULL), 0) AS DECIMAL(31, 4)) AS paid,
       CASE WHEN sum(amount) <> 0
            THEN CAST(COALESCE(sum(amount) FILTER (WHERE pay_date IS NOT NULL), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE)
       END AS paid_share
FROM priced WHERE value IS NOT NULL
GROUP BY pay_period, util_name
