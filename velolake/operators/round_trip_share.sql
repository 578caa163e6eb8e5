-- Round trips per month and rider class.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
c AS (
  SELECT yyyymm,
         CASE WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('member', 'subscriber') THEN 'member'
              WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('casual', 'customer') THEN 'casual'
         END AS rider_class,
         start_station_id = end_station_id AS is_round
  FROM d)
SELECT yyyymm, rider_class, count(*) AS trips, count(*) FILTER (WHERE is_round) AS round_trips,
       count(*) FILTER (WHERE is_round) / count(*) AS share
FROM c GROUP BY 1, 2
