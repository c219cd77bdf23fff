-- Accounts, active and lapsed counts and lifetime sales per country of the latest address.
WITH latest AS (
    SELECT aa.customer_id, co.country_name AS country
    FROM account_addresses aa
    JOIN addresses ad ON ad.address_id = aa.address_id
    JOIN provinces p ON p.province_id = ad.province_id
    JOIN countries co ON co.country_code = p.country_code
    QUALIFY row_number() OVER (PARTITION BY aa.customer_id ORDER BY ad.address_id DESC) = 1
),
sales AS (
    SELECT customer_id, CAST(round(sum(total_due), 3) AS DECIMAL(38, 3)) AS total_with_tax,
           max(order_ts) AS last_order_ts
    FROM sales_orders GROUP BY customer_id
),
as_of AS (SELECT max(order_ts) AS as_of FROM sales_orders)
SELECT l.country,
       count(*) AS accounts,
       count(*) FILTER (WHERE s.last_order_ts >= o.as_of - INTERVAL 365 DAY) AS active,
       count(*) FILTER (WHERE s.last_order_ts + INTERVAL 365 DAY < o.as_of) AS lapsed,
       CAST(sum(s.total_with_tax) AS DECIMAL(38, 3)) AS total_with_tax
FROM accounts a
LEFT JOIN latest l ON l.customer_id = a.customer_id
LEFT JOIN sales s ON s.customer_id = a.customer_id
CROSS JOIN as_of o
GROUP BY l.country
