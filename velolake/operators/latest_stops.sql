-- Each stop's row from its latest snapshot.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY gtfs_snapshot_date DESC, stop_name DESC NULLS LAST,
    stop_lat DESC NULLS LAST, stop_lon DESC NULLS LAST, location_type DESC NULLS LAST, parent_station DESC NULLS LAST) AS rn
  FROM stop_history)
SELECT stop_id, stop_name, stop_lat, stop_lon, location_type, parent_station, gtfs_snapshot_date,
       gtfs_snapshot_date = (SELECT max(gtfs_snapshot_date) FROM stop_history) AS still_listed
FROM r WHERE rn = 1
