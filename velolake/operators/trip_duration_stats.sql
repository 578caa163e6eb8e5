-- Duration statistics per month and rider class, exact median.
WITH d AS (SELECT DISTINCT * FROM bike_trips
           WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time),
c AS (
  SELECT yyyymm,
         CASE WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('member', 'subscriber') THEN 'member'
              WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('casual', 'customer') THEN 'casual'
         END AS rider_class,
         (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration
  FROM d)
SELECT yyyymm, rider_class, count(*) AS trips, avg(duration) AS mean_seconds, min(duration) AS min_seconds,
       max(duration) AS max_seconds, median(duration) AS median_seconds
FROM c GROUP BY 1, 2
