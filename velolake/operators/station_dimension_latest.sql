-- One current row per station: current name, usual position, activity span and volume.
WITH d AS (SELECT DISTINCT * FROM bike_trips),
m AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng, yyyymm FROM d
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, yyyymm FROM d
  WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL),
c AS (SELECT station_id, yyyymm, station_name, count(*) AS n FROM m GROUP BY 1, 2, 3),
b AS (SELECT station_id, yyyymm, station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, yyyymm ORDER BY n DESC, station_name) AS rn FROM c)
      WHERE rn = 1),
cur AS (SELECT station_id, station_name FROM (
          SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY yyyymm DESC) AS rn FROM b) WHERE rn = 1),
pos AS (SELECT station_id, lat, lng FROM (
          SELECT station_id, lat, lng, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, lng) AS rn
          FROM m WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY station_id, lat, lng) WHERE rn = 1),
span AS (SELECT station_id, min(yyyymm) AS first_month, max(yyyymm) AS last_month FROM m GROUP BY 1),
dep AS (SELECT start_station_id AS station_id, count(*) AS departures FROM d WHERE start_station_id IS NOT NULL GROUP BY 1),
arr AS (SELECT end_station_id AS station_id, count(*) AS arrivals FROM d WHERE end_station_id IS NOT NULL GROUP BY 1)
SELECT span.station_id, cur.station_name, pos.lat, pos.lng, first_month, last_month,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals
FROM span LEFT JOIN cur USING (station_id) LEFT JOIN pos USING (station_id)
LEFT JOIN dep USING (station_id) LEFT JOIN arr USING (station_id)
