-- Newest usable address (highest address id whose province and country exist).
WITH candidates AS (
    SELECT aa.customer_id, ad.address_id, ad.address_line1, ad.address_line2, ad.city,
           p.province_name AS state, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
)
SELECT customer_id, address_id, address_line1, address_line2, city, state, country
FROM candidates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id DESC) = 1
