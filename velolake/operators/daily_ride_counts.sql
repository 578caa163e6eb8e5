-- Rides and riding hours per calendar day of trip start.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_time IS NOT NULL)
SELECT CAST(start_time AS DATE) AS ride_date, count(*) AS rides,
       coalesce(sum(CASE WHEN end_time IS NOT NULL AND end_time >= start_time
                         THEN (epoch_us(end_time) - epoch_us(start_time)) / 3600e6 END), 0.0) AS ride_hours
FROM d GROUP BY 1
