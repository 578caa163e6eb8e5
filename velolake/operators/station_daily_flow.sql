-- Departures, arrivals and net flow per station and day.
WITH d AS (SELECT DISTINCT * FROM bike_trips),
e AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS flow_date, 1 AS dep, 0 AS arr
  FROM d WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(end_time AS DATE), 0, 1
  FROM d WHERE end_station_id IS NOT NULL AND end_time IS NOT NULL)
SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e GROUP BY 1, 2
