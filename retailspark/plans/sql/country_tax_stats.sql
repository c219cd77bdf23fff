-- Mean provincial top rate and share of taxed provinces per country.
WITH province_max AS (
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
SELECT country_code, mean_tax_rate, taxed_province_share FROM tax_stats
