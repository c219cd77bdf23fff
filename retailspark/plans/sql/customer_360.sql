-- One wide row per account: identity, latest address, sales and status.
WITH person AS (
    SELECT ac.customer_id, c.first_name, c.last_name, c.email
    FROM account_contacts ac JOIN contacts c ON c.contact_id = ac.contact_id
),
latest AS (
    SELECT aa.customer_id, ad.city, p.province_name AS state, co.country_name AS country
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
SELECT a.customer_id, a.account_number, a.customer_type,
       pe.first_name || ' ' || pe.last_name AS full_name, pe.email,
       l.city, l.state, l.country, s.order_count, s.total_with_tax, s.last_order_ts,
       CASE WHEN s.last_order_ts >= (SELECT max(order_ts) FROM sales_orders) - INTERVAL 365 DAY
            THEN 'Active' ELSE 'Inactive' END AS customer_status
FROM accounts a
LEFT JOIN person pe ON pe.customer_id = a.customer_id
LEFT JOIN latest l ON l.customer_id = a.customer_id
LEFT JOIN sales s ON s.customer_id = a.customer_id
