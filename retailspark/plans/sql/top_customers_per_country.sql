-- The ten individual customers with the highest total per country of their latest address.
WITH profile AS (
    SELECT a.customer_id, c.first_name || ' ' || c.last_name AS full_name
    FROM accounts a
    JOIN account_contacts ac ON ac.customer_id = a.customer_id
    JOIN contacts c ON c.contact_id = ac.contact_id
    WHERE a.customer_type = 'I'
),
latest AS (
    SELECT aa.customer_id, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
    QUALIFY row_number() OVER (PARTITION BY aa.customer_id ORDER BY ad.address_id DESC) = 1
),
sales AS (
    SELECT customer_id, count(order_id) AS order_count,
           CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax
    FROM sales_orders GROUP BY customer_id
)
SELECT l.country,
       CAST(row_number() OVER (PARTITION BY l.country ORDER BY s.total_with_tax DESC, p.customer_id) AS INTEGER)
           AS rank_in_country,
       p.customer_id, p.full_name, s.order_count, s.total_with_tax
FROM profile p
JOIN sales s ON s.customer_id = p.customer_id AND s.total_with_tax IS NOT NULL
LEFT JOIN latest l ON l.customer_id = p.customer_id
QUALIFY rank_in_country <= 10
