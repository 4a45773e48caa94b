-- Paid bills of owned apartments, one row per pay day, utility and provider, lists newest first.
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
SELECT apart_id, pay_date, util_name, company_name,
       string_agg(CAST(id AS VARCHAR), ';' ORDER BY pay_period DESC, id DESC) AS bills_id,
       string_agg(strftime(pay_period, '%Y-%m-%d'), ';' ORDER BY pay_period DESC, id DESC) AS pay_periods,
       string_agg(CAST(amount AS VARCHAR), ';' ORDER BY pay_period DESC, id DESC) AS payments
FROM counted WHERE pay_date IS NOT NULL
GROUP BY apart_id, pay_date, util_name, company_name
