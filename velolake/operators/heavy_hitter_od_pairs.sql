-- Station pairs carrying at least one percent of their month's trips, counted exactly.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
c AS (SELECT yyyymm, start_station_id, end_station_id, count(*) AS trips_estimate,
             sum(count(*)) OVER (PARTITION BY yyyymm) AS month_trips
      FROM d GROUP BY 1, 2, 3)
SELECT yyyymm, start_station_id, end_station_id, trips_estimate FROM c WHERE trips_estimate >= 0.01 * month_trips
