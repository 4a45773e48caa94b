-- Outstanding counted debt at each month end of 2021-2024, by brute force over all pairs.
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
months AS (SELECT CAST(last_day(DATE '2021-01-01' + to_months(CAST(k AS INTEGER))) AS DATE) AS month_end FROM range(48) t(k))
SELECT m.month_end, CAST(COALESCE(sum(c.amount), 0) AS DECIMAL(31, 4)) AS outstanding,
       count(c.id) AS bills, count(DISTINCT c.apart_id) AS apartments
FROM months m LEFT JOIN counted c
  ON c.pay_period <= m.month_end AND (c.pay_date IS NULL OR c.pay_date > m.month_end)
GROUP BY m.month_end
