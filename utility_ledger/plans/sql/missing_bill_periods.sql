-- Months without a bill inside each apartment's span for a utility and provider.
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
spans AS (
    SELECT apart_id, util_name, company_name,
           min(date_trunc('month', pay_period)) AS lo, max(date_trunc('month', pay_period)) AS hi
    FROM priced GROUP BY apart_id, util_name, company_name
),
months AS (
    SELECT apart_id, util_name, company_name,
           CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM spans
)
SELECT apart_id, util_name, company_name, m AS missing_period FROM months x
WHERE NOT EXISTS (
    SELECT 1 FROM priced p
    WHERE p.apart_id = x.apart_id AND p.util_name = x.util_name AND p.company_name = x.company_name
      AND date_trunc('month', p.pay_period) = x.m
)
