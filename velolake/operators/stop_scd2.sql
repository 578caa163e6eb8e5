-- Type-2 versions of stops over consecutive snapshots.
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gtfs_snapshot_date, stop_id
    ORDER BY stop_name NULLS FIRST, stop_lat NULLS FIRST, stop_lon NULLS FIRST, location_type NULLS FIRST,
             parent_station NULLS FIRST) AS rn FROM stop_history) WHERE rn = 1),
dates AS (SELECT gtfs_snapshot_date AS d, row_number() OVER (ORDER BY gtfs_snapshot_date) AS idx
          FROM (SELECT DISTINCT gtfs_snapshot_date FROM stop_history)),
x AS (SELECT o.*, dates.idx FROM one o JOIN dates ON o.gtfs_snapshot_date = dates.d),
f AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                      AND lag(stop_name) OVER w IS NOT DISTINCT FROM stop_name
                      AND lag(stop_lat) OVER w IS NOT DISTINCT FROM stop_lat
                      AND lag(stop_lon) OVER w IS NOT DISTINCT FROM stop_lon
                      AND lag(location_type) OVER w IS NOT DISTINCT FROM location_type
                      AND lag(parent_station) OVER w IS NOT DISTINCT FROM parent_station
                 THEN 0 ELSE 1 END AS starts
      FROM x WINDOW w AS (PARTITION BY stop_id ORDER BY idx)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY stop_id ORDER BY idx) AS version FROM f),
v AS (SELECT stop_id, version, min(gtfs_snapshot_date) AS valid_from, max(idx) AS last_idx,
             any_value(stop_name) AS stop_name, any_value(stop_lat) AS stop_lat, any_value(stop_lon) AS stop_lon,
             any_value(location_type) AS location_type, any_value(parent_station) AS parent_station
      FROM g GROUP BY stop_id, version)
SELECT v.stop_id, v.stop_name, v.stop_lat, v.stop_lon, v.location_type, v.parent_station, v.valid_from,
       nd.d AS valid_to, nd.d IS NULL AS is_current
FROM v LEFT JOIN dates nd ON nd.idx = v.last_idx + 1
