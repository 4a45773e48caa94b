WITH owned AS (
    SELECT DISTINCT a.id FROM apartments a JOIN ownerships o ON o.apart_id = a.id JOIN users u ON u.id = o.user_id
), counted AS (
    SELECT b.*, b.value * t.price_per_unit AS amount
    FROM (SELECT DISTINCT * FROM bills) b JOIN utilities t ON t.id = b.util_id
    WHERE b.value IS NOT NULL AND b.apart_id IN (SELECT id FROM owned)
), entries AS (
    SELECT apart_id, pay_period AS day, id AS bill_id, 'charge' AS entry, amount FROM counted
    UNION ALL
    SELECT apart_id, pay_date, id, 'payment', -amount FROM counted WHERE pay_date IS NOT NULL
)
SELECT apart_id, row_number() OVER w AS line, day, bill_id, entry, amount, sum(amount) OVER w AS balance
FROM entries WINDOW w AS (PARTITION BY apart_id ORDER BY day, bill_id, entry ROWS UNBOUNDED PRECEDING)
