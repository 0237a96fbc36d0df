-- Per postal prefix: row repeats, city spellings, states, points outside the
-- country's bounding box, the most frequent folded city and the mean of the
-- distinct in-bounds points.
WITH base AS (
    SELECT *,
           translate(regexp_replace(lower(trim(geolocation_city)), '\s+', ' ', 'g'),
                     'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS city,
           CASE WHEN geolocation_lat BETWEEN -33.75 AND 5.27
                 AND geolocation_lng BETWEEN -73.99 AND -34.79 THEN 0 ELSE 1 END AS outside
    FROM geolocation
),
per_prefix AS (
    SELECT geolocation_zip_code_prefix,
           COUNT(*) AS rows,
           COUNT(DISTINCT geolocation_city) AS city_spellings,
           COUNT(DISTINCT city) AS city_names,
           COUNT(DISTINCT geolocation_state) AS states,
           SUM(outside) AS out_of_bounds_rows
    FROM base GROUP BY geolocation_zip_code_prefix
),
city_counts AS (
    SELECT geolocation_zip_code_prefix, city, COUNT(*) AS n
    FROM base WHERE city IS NOT NULL GROUP BY geolocation_zip_code_prefix, city
),
top AS (
    SELECT geolocation_zip_code_prefix, city AS top_city FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix
                                     ORDER BY n DESC, city) AS r
        FROM city_counts) WHERE r = 1
),
points AS (
    SELECT geolocation_zip_code_prefix,
           COUNT(*) AS distinct_rows,
           AVG(CASE WHEN geolocation_lat BETWEEN -33.75 AND 5.27
                     AND geolocation_lng BETWEEN -73.99 AND -34.79 THEN geolocation_lat END) AS center_lat,
           AVG(CASE WHEN geolocation_lat BETWEEN -33.75 AND 5.27
                     AND geolocation_lng BETWEEN -73.99 AND -34.79 THEN geolocation_lng END) AS center_lng
    FROM (SELECT DISTINCT * FROM geolocation) GROUP BY geolocation_zip_code_prefix
)
SELECT p.geolocation_zip_code_prefix, p.rows, p.rows - d.distinct_rows AS repeated_rows,
       p.city_spellings, p.city_names, t.top_city, p.states, p.out_of_bounds_rows,
       d.center_lat, d.center_lng
FROM per_prefix p
JOIN points d ON p.geolocation_zip_code_prefix IS NOT DISTINCT FROM d.geolocation_zip_code_prefix
LEFT JOIN top t ON p.geolocation_zip_code_prefix IS NOT DISTINCT FROM t.geolocation_zip_code_prefix
ORDER BY p.geolocation_zip_code_prefix NULLS FIRST
