-- Sales of 365 days against the 365 days before, per country, split by what customers did.
WITH current AS (
    SELECT t.country_code, o.customer_id, o.order_ts, coalesce(o.total_due, 0) AS amount
    FROM (SELECT * FROM sales_orders
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1) o
    LEFT JOIN territories t USING (territory_id)
), bounds AS (SELECT min(order_ts) AS oldest, max(order_ts) AS newest FROM current),
periods AS (
    SELECT newest - to_days(CAST(365 * (n + 1) AS INTEGER)) + INTERVAL 1 MICROSECOND AS period_start
    FROM bounds, range(100) r(n)
), pairs AS (
    SELECT period_start AS s, period_start - INTERVAL 365 DAY AS p, period_start + INTERVAL 365 DAY AS e
    FROM periods, bounds WHERE period_start - INTERVAL 365 DAY >= oldest
), customers AS (
    SELECT s, country_code, customer_id,
        sum(amount) FILTER (order_ts >= s) AS now,
        sum(amount) FILTER (order_ts >= p AND order_ts < s) AS before,
        count(*) FILTER (order_ts < s) AS earlier
    FROM current JOIN pairs ON order_ts < e
    GROUP BY ALL
    HAVING now IS NOT NULL OR before IS NOT NULL
)
SELECT s AS period_start, country_code,
    coalesce(sum(before), 0)::DECIMAL(38, 4) AS previous_total,
    coalesce(sum(now) FILTER (customer_id IS NOT NULL AND earlier = 0), 0)::DECIMAL(38, 4) AS won,
    coalesce(sum(now) FILTER (customer_id IS NOT NULL AND earlier > 0 AND before IS NULL), 0)::DECIMAL(38, 4) AS returned,
    coalesce(sum(-before) FILTER (customer_id IS NOT NULL AND now IS NULL), 0)::DECIMAL(38, 4) AS lost,
    coalesce(sum(now - before) FILTER (customer_id IS NOT NULL AND now > before), 0)::DECIMAL(38, 4) AS increased,
    coalesce(sum(now - before) FILTER (customer_id IS NOT NULL AND now < before), 0)::DECIMAL(38, 4) AS decreased,
    coalesce(sum(coalesce(now, 0) - coalesce(before, 0)) FILTER (customer_id IS NULL), 0)::DECIMAL(38, 4) AS unassigned,
    coalesce(sum(now), 0)::DECIMAL(38, 4) AS total
FROM customers GROUP BY s, country_code
