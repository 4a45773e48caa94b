-- Distinct bills with a pay date.
SELECT DISTINCT * FROM bills WHERE pay_date IS NOT NULL
