-- Distinct stops per snapshot and location type, and those with coordinates.
SELECT gtfs_snapshot_date, location_type, count(DISTINCT stop_id) AS stops,
       count(DISTINCT CASE WHEN stop_lat IS NOT NULL AND stop_lon IS NOT NULL THEN stop_id END) AS with_coordinates
FROM stop_history GROUP BY 1, 2
