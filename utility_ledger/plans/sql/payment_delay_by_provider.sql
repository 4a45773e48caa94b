-- Days from billing period to payment per utility and provider.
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
d AS (SELECT *, date_diff('day', pay_period, pay_date) AS delay FROM priced WHERE pay_date IS NOT NULL)
SELECT util_name, company_name, count(*) AS paid_bills, avg(delay) AS avg_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, count(*) FILTER (WHERE delay < 0) AS prepaid
FROM d GROUP BY util_name, company_name
