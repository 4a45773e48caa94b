-- Bills above five times the median of the same apartment's previous twelve months, by brute force.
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
p AS (SELECT * FROM priced WHERE value IS NOT NULL),
base AS (
    SELECT a.id, a.apart_id, a.util_name, a.pay_period, a.value, count(*) AS n,
           CAST(median(CAST(h.value AS DOUBLE)) AS DECIMAL(12, 3)) AS baseline
    FROM p a JOIN p h
      ON h.apart_id = a.apart_id AND h.util_name = a.util_name
     AND h.pay_period >= a.pay_period - INTERVAL 12 MONTH AND h.pay_period < a.pay_period
    GROUP BY a.id, a.apart_id, a.util_name, a.pay_period, a.value
)
SELECT id AS bill_id, apart_id, util_name, pay_period, value, baseline
FROM base WHERE n >= 3 AND value > 5 * baseline
