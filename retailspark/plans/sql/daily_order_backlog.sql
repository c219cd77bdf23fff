-- Orders open on each day and territory: every order joined with all days it was open.
WITH current AS (
    SELECT territory_id, coalesce(total_due, 0) AS amount, CAST(order_ts AS DATE) AS placed,
        coalesce(CAST(ship_ts AS DATE), CASE WHEN status IN (5, 6) THEN CAST(modified_ts AS DATE) END, DATE '9999-12-31') AS closed
    FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1
), days AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS d FROM current)
)
SELECT day, territory_id, count(*) AS open_orders, sum(amount)::DECIMAL(38, 4) AS open_total, min(placed) AS oldest_order_date
FROM current JOIN days ON day >= placed AND day < closed
GROUP BY day, territory_id
