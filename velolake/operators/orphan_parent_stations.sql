-- Stops whose parent is absent from the same snapshot.
SELECT DISTINCT s.gtfs_snapshot_date, s.stop_id, s.parent_station FROM stop_history s
WHERE s.parent_station IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stop_history p WHERE p.gtfs_snapshot_date = s.gtfs_snapshot_date AND p.stop_id = s.parent_station)
