-- The ten busiest start stations of every month.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL),
c AS (SELECT yyyymm, start_station_id AS station_id, count(*) AS departures FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY yyyymm ORDER BY departures DESC, station_id) AS INTEGER) AS rank FROM c)
SELECT yyyymm, rank, station_id, departures FROM r WHERE rank <= 10
