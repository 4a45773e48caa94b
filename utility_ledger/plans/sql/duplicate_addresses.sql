-- Apartments whose addresses match once case and white space are normalized.
WITH n AS (
    SELECT id,
           lower(trim(regexp_replace(country, '\s+', ' ', 'g'))) AS c1,
           lower(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS c2,
           lower(trim(regexp_replace(street, '\s+', ' ', 'g'))) AS c3,
           lower(trim(regexp_replace(building, '\s+', ' ', 'g'))) AS c4,
           lower(trim(regexp_replace(apartment, '\s+', ' ', 'g'))) AS c5
    FROM apartments
),
g AS (SELECT c1, c2, c3, c4, c5, min(id) AS group_id FROM n GROUP BY ALL HAVING count(*) >= 2)
SELECT n.id AS apart_id, g.group_id FROM n JOIN g USING (c1, c2, c3, c4, c5)
