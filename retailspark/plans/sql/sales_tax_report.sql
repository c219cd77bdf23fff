-- The ranked monthly report with each country's tax figures.
WITH monthly AS (
    SELECT last_day(CAST(s.order_ts AS DATE)) AS month, t.country_code, t.territory_name AS region,
           count(DISTINCT s.order_id) AS order_count,
           count(DISTINCT s.customer_id) AS customer_count,
           count(DISTINCT s.salesperson_id) AS salesperson_count,
           CAST(round(sum(s.total_due), 0) AS BIGINT) AS total_with_tax
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
    GROUP BY 1, 2, 3
),
province_max AS (
    SELECT r.province_id, p.country_code, max(r.tax_rate) AS max_tax_rate, count(*) AS rate_count
    FROM tax_rates r JOIN provinces p ON p.province_id = r.province_id
    GROUP BY r.province_id, p.country_code
),
province_counts AS (SELECT country_code, count(*) AS n FROM provinces GROUP BY country_code),
tax_stats AS (
    -- Rounding half up in integer arithmetic: rates are non-negative.
    SELECT m.country_code,
           CAST(CASE WHEN count(m.max_tax_rate) = 0 THEN NULL ELSE
               (CAST(sum(m.max_tax_rate) * 10000 AS HUGEINT) + 500 * count(m.max_tax_rate))
                   // (1000 * count(m.max_tax_rate)) END AS DOUBLE) / 10 AS mean_tax_rate,
           CAST((200 * count(*) + any_value(c.n)) // (2 * any_value(c.n)) AS DOUBLE) / 100 AS taxed_province_share
    FROM province_max m JOIN province_counts c ON c.country_code = m.country_code
    GROUP BY m.country_code
)
SELECT m.month, m.country_code, m.region, m.order_count, m.customer_count, m.salesperson_count,
       m.total_with_tax,
       CAST(sum(m.total_with_tax) OVER (PARTITION BY m.country_code ORDER BY m.month) AS BIGINT) AS cumulative_total,
       CAST(rank() OVER (PARTITION BY m.country_code ORDER BY m.total_with_tax DESC NULLS LAST) AS BIGINT)
           AS country_sales_rank,
       x.mean_tax_rate, x.taxed_province_share
FROM monthly m LEFT JOIN tax_stats x ON x.country_code = m.country_code
ORDER BY m.country_code ASC NULLS FIRST, m.month DESC, m.region NULLS FIRST
