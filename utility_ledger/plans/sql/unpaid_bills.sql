-- Distinct bills without a pay date.
SELECT DISTINCT * FROM bills WHERE pay_date IS NULL
