WITH current_orders AS (
    SELECT DISTINCT * FROM sales_orders o
    WHERE revision_number = (SELECT max(revision_number) FROM sales_orders n WHERE n.order_id = o.order_id)
),
links AS (
    SELECT l.customer_id, l.address_id, l.modified_ts
    FROM account_addresses l
    JOIN addresses a USING (address_id)
    JOIN provinces p USING (province_id)
    JOIN countries c USING (country_code)
)
SELECT
    o.order_id,
    CAST(o.order_ts AS DATE) AS order_date,
    CASE WHEN o.customer_id IN (SELECT customer_id FROM accounts) THEN o.customer_id END AS customer_id,
    (SELECT max(l.address_id) FROM links l WHERE l.customer_id = o.customer_id AND l.modified_ts <= o.order_ts) AS address_id,
    CASE WHEN o.territory_id IN (SELECT territory_id FROM territories) THEN o.territory_id END AS territory_id,
    o.salesperson_id, o.status, o.online_order, o.subtotal, o.tax_amt, o.freight, o.total_due
FROM current_orders o
