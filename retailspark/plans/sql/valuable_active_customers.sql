-- Active individual customers over either threshold, newest North America address split; first 500.
WITH profile AS (
    SELECT a.customer_id, c.first_name, c.last_name,
           c.first_name || ' ' || c.last_name AS full_name,
           CASE WHEN c.title IS NOT NULL THEN c.title || ' ' || c.last_name
                ELSE 'Dear ' || c.last_name END AS addressing_title,
           c.email, c.phone, a.account_number, a.customer_type
    FROM accounts a
    JOIN account_contacts ac ON ac.customer_id = a.customer_id
    JOIN contacts c ON c.contact_id = ac.contact_id
),
in_group AS (
    SELECT aa.customer_id, ad.address_line1, ad.address_line2, ad.city,
           p.province_name AS state, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
    WHERE p.country_code IN (SELECT country_code FROM territories WHERE territory_group = 'North America')
    QUALIFY row_number() OVER (PARTITION BY aa.customer_id ORDER BY ad.address_id DESC) = 1
),
sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax,
           max(order_ts) AS last_order_ts
    FROM sales_orders GROUP BY customer_id
)
SELECT p.customer_id, p.first_name, p.last_name, p.full_name, p.addressing_title, p.email, p.phone,
       p.account_number, p.customer_type, g.city, g.state, g.country, g.address_line1, g.address_line2,
       CASE WHEN g.address_line1 IS NULL THEN NULL
            WHEN NOT contains(g.address_line1, ' ') THEN ''
            ELSE split_part(g.address_line1, ' ', 1) END AS address_no,
       CASE WHEN NOT contains(g.address_line1, ' ') THEN g.address_line1
            ELSE regexp_replace(g.address_line1, '^[^ ]* ', '') END AS address_street,
       s.order_count, s.total_with_tax, 'Active' AS customer_status, s.last_order_ts
FROM profile p
JOIN sales s ON s.customer_id = p.customer_id
LEFT JOIN in_group g ON g.customer_id = p.customer_id
WHERE p.customer_type = 'I'
  AND (s.total_with_tax >= 2500 OR s.order_count >= 5)
  AND s.last_order_ts >= (SELECT max(order_ts) FROM sales_orders) - INTERVAL 365 DAY
ORDER BY g.country ASC NULLS FIRST, g.state ASC NULLS FIRST, s.last_order_ts DESC, p.customer_id ASC
LIMIT 500
