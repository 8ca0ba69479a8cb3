WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS y, geolocation_lng AS x,
           geolocation_state AS state, geolocation_city AS city,
           y BETWEEN -34 AND 6 AND x BETWEEN -74 AND -32 AS inside,
           count(state) OVER (PARTITION BY zip_code_prefix, state) AS same_state,
           count(city) OVER (PARTITION BY zip_code_prefix, city) AS same_city
    FROM raw_geolocation
    WHERE zip_code_prefix IS NOT NULL
)
SELECT zip_code_prefix, count(*) AS n_points, count(*) FILTER (inside) AS n_inside,
       avg(y) FILTER (inside) AS lat, avg(x) FILTER (inside) AS lng,
       first(state ORDER BY same_state DESC, state) AS main_state,
       first(city ORDER BY same_city DESC, city) AS main_city
FROM points
GROUP BY zip_code_prefix
