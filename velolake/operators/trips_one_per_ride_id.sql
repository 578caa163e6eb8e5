-- One row per ride id: greatest month, latest end (NULL last), latest start, smallest start station.
WITH d AS (SELECT DISTINCT ride_id, rideable_type, start_time, end_time, start_station_id, end_station_id, member_type, yyyymm
           FROM bike_trips WHERE ride_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY yyyymm DESC, end_time DESC NULLS LAST,
                                   start_time DESC NULLS LAST, start_station_id ASC NULLS LAST,
                                   end_station_id ASC NULLS LAST, rideable_type ASC NULLS LAST,
                                   member_type ASC NULLS LAST) AS rn FROM d)
SELECT ride_id, rideable_type, start_time, end_time, start_station_id, end_station_id, member_type, yyyymm FROM r WHERE rn = 1
