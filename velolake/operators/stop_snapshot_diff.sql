-- Stop changes between consecutive present snapshots.
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gtfs_snapshot_date, stop_id
    ORDER BY stop_name NULLS FIRST, stop_lat NULLS FIRST, stop_lon NULLS FIRST, location_type NULLS FIRST,
             parent_station NULLS FIRST) AS rn FROM stop_history) WHERE rn = 1),
dates AS (SELECT gtfs_snapshot_date AS d, lag(gtfs_snapshot_date) OVER (ORDER BY gtfs_snapshot_date) AS prev
          FROM (SELECT DISTINCT gtfs_snapshot_date FROM stop_history)),
pairs AS (SELECT d, prev FROM dates WHERE prev IS NOT NULL),
n AS (SELECT p.d, o.* FROM pairs p JOIN one o ON o.gtfs_snapshot_date = p.d),
o AS (SELECT p.d, o.* FROM pairs p JOIN one o ON o.gtfs_snapshot_date = p.prev),
j AS (SELECT coalesce(n.d, o.d) AS d, coalesce(n.stop_id, o.stop_id) AS stop_id, n.stop_id AS nid, o.stop_id AS oid,
             n.stop_name AS nn, o.stop_name AS on_, n.stop_lat AS nlat, o.stop_lat AS olat, n.stop_lon AS nlon,
             o.stop_lon AS olon, n.location_type AS nt, o.location_type AS ot, n.parent_station AS np, o.parent_station AS op
      FROM n FULL JOIN o ON n.d = o.d AND n.stop_id = o.stop_id)
SELECT d AS gtfs_snapshot_date, stop_id, 'added' AS change FROM j WHERE oid IS NULL
UNION ALL SELECT d, stop_id, 'removed' FROM j WHERE nid IS NULL
UNION ALL SELECT d, stop_id, 'renamed' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL AND nn IS DISTINCT FROM on_
UNION ALL SELECT d, stop_id, 'moved' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL
  AND (nlat IS DISTINCT FROM olat OR nlon IS DISTINCT FROM olon)
UNION ALL SELECT d, stop_id, 'retyped' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL AND nt IS DISTINCT FROM ot
UNION ALL SELECT d, stop_id, 'reparented' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL AND np IS DISTINCT FROM op
