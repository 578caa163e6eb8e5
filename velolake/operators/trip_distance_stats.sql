-- Haversine trip distance (radius 6371.0088 km) per month and bike type.
WITH d AS (SELECT DISTINCT * FROM bike_trips
           WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL),
k AS (
  SELECT yyyymm, rideable_type,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2)))) AS km
  FROM d)
SELECT yyyymm, rideable_type, count(*) AS trips, avg(km) AS mean_km, max(km) AS max_km,
       count(*) FILTER (WHERE km = 0) AS zero_distance
FROM k GROUP BY 1, 2
