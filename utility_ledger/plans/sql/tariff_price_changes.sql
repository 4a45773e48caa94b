-- Price changes between consecutive tariffs of each utility and provider, with bills under each tariff.
WITH b AS (SELECT DISTINCT * FROM bills),
per AS (SELECT util_id, count(*) AS bills, sum(value) AS units FROM b GROUP BY util_id),
steps AS (
    SELECT util_name, company_name, id AS from_tariff, price_per_unit AS old_price,
           lead(id) OVER w AS to_tariff, lead(start_date) OVER w AS changed_on,
           lead(price_per_unit) OVER w AS new_price
    FROM utilities
    WINDOW w AS (PARTITION BY util_name, company_name ORDER BY start_date, id)
)
SELECT s.util_name, s.company_name, s.from_tariff, s.to_tariff, s.changed_on, s.old_price, s.new_price,
       CAST(COALESCE(p1.bills, 0) AS BIGINT) AS bills_before, CAST(COALESCE(p2.bills, 0) AS BIGINT) AS bills_after,
       CAST(COALESCE(p1.units, 0) AS DECIMAL(20, 2)) AS units_before,
       CAST(COALESCE(p2.units, 0) AS DECIMAL(20, 2)) AS units_after
FROM steps s LEFT JOIN per p1 ON p1.util_id = s.from_tariff LEFT JOIN per p2 ON p2.util_id = s.to_tariff
WHERE s.to_tariff IS NOT NULL AND s.new_price <> s.old_price
