-- Tariff history per utility and provider and whether two tariffs share a day.
WITH clashes AS (
    SELECT DISTINCT x.util_name, x.company_name FROM utilities x JOIN utilities y
      ON x.util_name = y.util_name AND x.company_name = y.company_name AND x.id < y.id
     AND x.start_date <= COALESCE(y.end_date, DATE '9999-12-31')
     AND y.start_date <= COALESCE(x.end_date, DATE '9999-12-31')
),
groups AS (
    SELECT util_name, company_name,
           list(id ORDER BY start_date, id) AS tariff_ids,
           list(price_per_unit ORDER BY start_date, id) AS prices
    FROM utilities GROUP BY util_name, company_name
)
SELECT g.util_name, g.company_name, g.tariff_ids, g.prices, o.util_name IS NOT NULL AS overlapping
FROM groups g LEFT JOIN clashes o ON o.util_name = g.util_name AND o.company_name = g.company_name
