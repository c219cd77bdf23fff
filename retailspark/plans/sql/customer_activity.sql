-- Individual customers labelled Active or Inactive; the 500 highest ids.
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
latest AS (
    SELECT aa.customer_id, ad.address_line1, ad.address_line2, ad.city,
           p.province_name AS state, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
    QUALIFY row_number() OVER (PARTITION BY aa.customer_id ORDER BY ad.address_id DESC) = 1
),
sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax,
           max(order_ts) AS last_order_ts
    FROM sales_orders GROUP BY customer_id
)
SELECT p.customer_id, p.first_name, p.last_name, p.full_name, p.addressing_title, p.email, p.phone,
       p.account_number, p.customer_type, l.city, l.state, l.country, l.address_line1, l.address_line2,
       s.order_count, s.total_with_tax, s.last_order_ts,
       CASE WHEN s.last_order_ts >= (SELECT max(order_ts) FROM sales_orders) - INTERVAL 365 DAY
            THEN 'Active' ELSE 'Inactive' END AS customer_status
FROM profile p
LEFT JOIN latest l ON l.customer_id = p.customer_id
LEFT JOIN sales s ON s.customer_id = p.customer_id
WHERE p.customer_type = 'I'
ORDER BY p.customer_id DESC
LIMIT 500
