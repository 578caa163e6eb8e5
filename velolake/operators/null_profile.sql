-- Rows and NULLs per month and column.
UNPIVOT (
  SELECT yyyymm, count(*) AS rows,
    count(*) FILTER (WHERE ride_id IS NULL) AS ride_id,
    count(*) FILTER (WHERE rideable_type IS NULL) AS rideable_type,
    count(*) FILTER (WHERE start_time IS NULL) AS start_time,
    count(*) FILTER (WHERE end_time IS NULL) AS end_time,
    count(*) FILTER (WHERE start_station_id IS NULL) AS start_station_id,
    count(*) FILTER (WHERE start_station_name IS NULL) AS start_station_name,
    count(*) FILTER (WHERE end_station_id IS NULL) AS end_station_id,
    count(*) FILTER (WHERE end_station_name IS NULL) AS end_station_name,
    count(*) FILTER (WHERE start_lat IS NULL) AS start_lat,
    count(*) FILTER (WHERE start_lng IS NULL) AS start_lng,
    count(*) FILTER (WHERE end_lat IS NULL) AS end_lat,
    count(*) FILTER (WHERE end_lng IS NULL) AS end_lng,
    count(*) FILTER (WHERE member_type IS NULL) AS member_type
  FROM bike_trips GROUP BY yyyymm)
ON ride_id, rideable_type, start_time, end_time, start_station_id, start_station_name, end_station_id,
   end_station_name, start_lat, start_lng, end_lat, end_lng, member_type
INTO NAME column_name VALUE nulls
