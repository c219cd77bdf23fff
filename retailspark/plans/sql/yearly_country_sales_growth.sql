-- Calendar-year total per country with the change on the previous year.
WITH yearly AS (
    SELECT CAST(year(s.order_ts) AS INTEGER) AS year, t.country_code,
           CAST(sum(s.total_due) AS DECIMAL(38, 4)) AS total_due
    FROM sales_orders s LEFT JOIN territories t ON t.territory_id = s.territory_id
    GROUP BY 1, 2
)
SELECT y.year, y.country_code, y.total_due, p.total_due AS prior_total_due,
       CASE WHEN p.total_due IS NULL OR p.total_due = 0 THEN NULL
            ELSE CAST(y.total_due AS DOUBLE) / CAST(p.total_due AS DOUBLE) - 1 END AS growth
FROM yearly y
LEFT JOIN yearly p ON p.year = y.year - 1 AND p.country_code IS NOT DISTINCT FROM y.country_code
