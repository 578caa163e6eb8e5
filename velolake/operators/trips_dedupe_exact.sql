-- One row per distinct row of the trip table.
SELECT DISTINCT ride_id, rideable_type, start_time, end_time, start_station_id, start_station_name, end_station_id,
       end_station_name, start_lat, start_lng, end_lat, end_lng, member_type, yyyymm
FROM bike_trips
