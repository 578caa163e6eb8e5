-- Ride starts by ISO weekday and hour, per rider class.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_time IS NOT NULL)
SELECT CASE WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('member', 'subscriber') THEN 'member'
            WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('casual', 'customer') THEN 'casual'
       END AS rider_class,
       CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS rides
FROM d GROUP BY 1, 2, 3
