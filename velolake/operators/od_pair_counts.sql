-- Trips and exact median minutes per month and station pair.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
SELECT yyyymm, start_station_id, end_station_id, count(*) AS trips,
       median((epoch_us(end_time) - epoch_us(start_time)) / 60e6) AS median_minutes
FROM d GROUP BY 1, 2, 3
