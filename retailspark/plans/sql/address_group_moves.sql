-- Newest address outside North America while an in-group address remains.
WITH candidates AS (
    SELECT aa.customer_id, ad.address_id, p.country_code, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
),
grp AS (SELECT DISTINCT country_code FROM territories WHERE territory_group = 'North America'),
latest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id DESC) = 1
),
in_group AS (
    SELECT * FROM candidates WHERE country_code IN (SELECT country_code FROM grp)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id DESC) = 1
)
SELECT l.customer_id, l.address_id AS latest_address_id, l.country AS latest_country,
       g.address_id AS in_group_address_id, g.country AS in_group_country
FROM latest l JOIN in_group g ON g.customer_id = l.customer_id
WHERE l.address_id <> g.address_id
  AND l.country_code NOT IN (SELECT country_code FROM grp)
