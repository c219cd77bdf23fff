WITH links AS (
    SELECT l.customer_id, l.address_id, l.modified_ts
    FROM account_addresses l
    JOIN addresses a USING (address_id)
    JOIN provinces p USING (province_id)
    JOIN countries c USING (country_code)
),
candidates AS (
    SELECT o.order_id, o.revision_number, o.customer_id, o.order_ts, o.total_due,
           o.territory_id AS stored_territory_id,
           (SELECT territory_id FROM territories t WHERE t.territory_id = o.territory_id) AS own,
           (SELECT t.territory_id FROM addresses a JOIN provinces p USING (province_id)
            JOIN territories t ON t.territory_id = p.territory_id
            WHERE a.address_id = (SELECT max(l.address_id) FROM links l
                                  WHERE l.customer_id = o.customer_id AND l.modified_ts <= o.order_ts)) AS lived,
           (SELECT t.territory_id FROM accounts c JOIN territories t USING (territory_id)
            WHERE c.customer_id = o.customer_id) AS home
    FROM sales_orders o
)
SELECT order_id, revision_number, customer_id, order_ts, total_due, stored_territory_id,
       coalesce(own, lived, home) AS territory_id,
       CASE WHEN own IS NOT NULL THEN 'order' WHEN lived IS NOT NULL THEN 'address'
            WHEN home IS NOT NULL THEN 'account' ELSE 'none' END AS territory_source
FROM candidates
