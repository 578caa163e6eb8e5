-- Periods of months in which each station id carried each (most frequent) name.
WITH d AS (SELECT DISTINCT * FROM bike_trips),
m AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, yyyymm FROM d
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, yyyymm FROM d
  WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL),
c AS (SELECT station_id, yyyymm, station_name, count(*) AS n FROM m GROUP BY 1, 2, 3),
b AS (SELECT station_id, yyyymm, station_name FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, yyyymm ORDER BY n DESC, station_name) AS rn FROM c)
      WHERE rn = 1),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> station_name THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_id ORDER BY yyyymm) AS run
      FROM (SELECT *, lag(station_name) OVER (PARTITION BY station_id ORDER BY yyyymm) AS prev FROM b)),
p AS (SELECT station_id, run, min(station_name) AS station_name, min(yyyymm) AS valid_from, max(yyyymm) AS valid_to
      FROM g GROUP BY station_id, run)
SELECT station_id, station_name, valid_from, valid_to,
       valid_to = max(valid_to) OVER (PARTITION BY station_id) AS is_current
FROM p
