WITH wrong AS (
    SELECT b.*, t.util_name, t.company_name, b.value * t.price_per_unit AS billed
    FROM (SELECT DISTINCT * FROM bills) b JOIN utilities t ON t.id = b.util_id
    WHERE b.value IS NOT NULL AND (b.pay_period < t.start_date OR b.pay_period > t.end_date)
), ranked AS (
    SELECT w.*, t.id AS right_util_id, w.value * t.price_per_unit AS correct,
           row_number() OVER (PARTITION BY w.id ORDER BY t.start_date DESC, t.id) AS place
    FROM wrong w LEFT JOIN utilities t
      ON t.util_name = w.util_name AND t.company_name = w.company_name
     AND t.start_date <= w.pay_period AND (t.end_date IS NULL OR t.end_date >= w.pay_period)
)
SELECT id AS bill_id, apart_id, pay_date IS NOT NULL AS paid, billed, right_util_id, correct, correct - billed AS correction
FROM ranked WHERE place = 1
