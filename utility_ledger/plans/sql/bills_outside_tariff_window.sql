-- Bills whose tariff was not in force during the billing period.
SELECT DISTINCT b.id AS bill_id, b.util_id, b.pay_period, t.start_date, t.end_date
FROM bills b JOIN utilities t ON t.id = b.util_id
WHERE b.pay_period < t.start_date OR (t.end_date IS NOT NULL AND b.pay_period > t.end_date)
