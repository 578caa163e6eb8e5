-- Rows, distinct rows and most copies of one row per month.
WITH c AS (
  SELECT yyyymm, count(*) AS copies FROM bike_trips
  GROUP BY ride_id, rideable_type, start_time, end_time, start_station_id, start_station_name, end_station_id,
           end_station_name, start_lat, start_lng, end_lat, end_lng, member_type, yyyymm)
SELECT yyyymm, sum(copies) AS rows, count(*) AS distinct_rows, max(copies) AS max_copies FROM c GROUP BY yyyymm
