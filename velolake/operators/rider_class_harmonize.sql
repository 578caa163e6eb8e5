-- Every trip with its harmonised rider class.
SELECT *,
  CASE WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('member', 'subscriber') THEN 'member'
       WHEN lower(regexp_replace(member_type, '^\s+|\s+$', '', 'g')) IN ('casual', 'customer') THEN 'casual'
  END AS rider_class
FROM bike_trips
