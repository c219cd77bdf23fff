-- Provinces and taxed provinces per country code, codes without any included.
WITH codes AS (SELECT country_code FROM countries UNION SELECT country_code FROM provinces),
taxed AS (SELECT DISTINCT province_id FROM tax_rates)
SELECT k.country_code, c.country_name,
       (SELECT count(*) FROM provinces p WHERE p.country_code = k.country_code) AS province_count,
       (SELECT count(*) FROM provinces p
         WHERE p.country_code = k.country_code AND p.province_id IN (SELECT province_id FROM taxed)) AS taxed_count
FROM codes k LEFT JOIN countries c ON c.country_code = k.country_code
