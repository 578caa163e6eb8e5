-- Snapshot days whose rows outnumber their distinct ids.
SELECT * FROM (
  SELECT 'stop_history' AS table_name, gtfs_snapshot_date, count(*) AS rows, count(DISTINCT stop_id) AS distinct_ids
  FROM stop_history GROUP BY 2
  UNION ALL
  SELECT 'route_history', gtfs_snapshot_date, count(*), count(DISTINCT route_id) FROM route_history GROUP BY 2)
WHERE rows > distinct_ids
