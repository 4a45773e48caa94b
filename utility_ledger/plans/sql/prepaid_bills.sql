-- Bills paid before their period began.
SELECT DISTINCT id AS bill_id, apart_id, pay_period, pay_date,
       CAST(date_diff('day', pay_date, pay_period) AS INTEGER) AS days_early
FROM bills WHERE pay_date < pay_period
