-- Apartments with two or more existing owners, and their unpaid debt.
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
links AS (
    SELECT DISTINCT o.user_id, o.apart_id FROM ownerships o
    JOIN users u ON u.id = o.user_id JOIN apartments a ON a.id = o.apart_id
),
debts AS (SELECT apart_id, sum(amount) AS owed FROM counted WHERE pay_date IS NULL GROUP BY apart_id),
groups AS (SELECT apart_id, list_sort(list(user_id)) AS owners FROM links GROUP BY apart_id HAVING count(*) >= 2)
SELECT g.apart_id, g.owners, CAST(COALESCE(d.owed, 0) AS DECIMAL(31, 4)) AS owed
FROM groups g LEFT JOIN debts d ON d.apart_id = g.apart_id
