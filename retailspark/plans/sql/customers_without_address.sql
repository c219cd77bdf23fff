-- Accounts with no usable address, with their number of address links.
WITH usable AS (
    SELECT DISTINCT aa.customer_id
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
),
links AS (SELECT customer_id, count(*) AS n FROM account_addresses GROUP BY customer_id)
SELECT a.customer_id, a.account_number, a.customer_type, coalesce(l.n, 0) AS address_links
FROM accounts a LEFT JOIN links l ON l.customer_id = a.customer_id
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.customer_id = a.customer_id)
