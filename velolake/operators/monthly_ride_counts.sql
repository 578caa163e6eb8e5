-- Rides per month and rider class over the distinct rows of the trip table.
WITH d AS (SELECT DISTINCT * FROM bike_trips),
c AS (
  SELECT yyyymm,
         CASE WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('member', 'subscriber') THEN 'member'
              WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('casual', 'customer') THEN 'casual'
         END AS rider_class
  FROM d)
SELECT yyyymm, rider_class, count(*) AS rides FROM c GROUP BY yyyymm, rider_class
