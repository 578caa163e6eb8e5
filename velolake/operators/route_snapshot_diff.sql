-- Route changes between consecutive present snapshots.
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gtfs_snapshot_date, route_id
    ORDER BY route_short_name NULLS FIRST, route_long_name NULLS FIRST, route_type NULLS FIRST,
             agency_id NULLS FIRST) AS rn FROM route_history) WHERE rn = 1),
dates AS (SELECT gtfs_snapshot_date AS d, lag(gtfs_snapshot_date) OVER (ORDER BY gtfs_snapshot_date) AS prev
          FROM (SELECT DISTINCT gtfs_snapshot_date FROM route_history)),
pairs AS (SELECT d, prev FROM dates WHERE prev IS NOT NULL),
n AS (SELECT p.d, o.* FROM pairs p JOIN one o ON o.gtfs_snapshot_date = p.d),
o AS (SELECT p.d, o.* FROM pairs p JOIN one o ON o.gtfs_snapshot_date = p.prev),
j AS (SELECT coalesce(n.d, o.d) AS d, coalesce(n.route_id, o.route_id) AS route_id, n.route_id AS nid, o.route_id AS oid,
             n.route_short_name AS ns, o.route_short_name AS os, n.route_long_name AS nl, o.route_long_name AS ol,
             n.route_type AS nt, o.route_type AS ot, n.agency_id AS na, o.agency_id AS oa
      FROM n FULL JOIN o ON n.d = o.d AND n.route_id = o.route_id)
SELECT d AS gtfs_snapshot_date, route_id, 'added' AS change FROM j WHERE oid IS NULL
UNION ALL SELECT d, route_id, 'removed' FROM j WHERE nid IS NULL
UNION ALL SELECT d, route_id, 'renamed' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL
  AND (ns IS DISTINCT FROM os OR nl IS DISTINCT FROM ol)
UNION ALL SELECT d, route_id, 'retyped' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL AND nt IS DISTINCT FROM ot
UNION ALL SELECT d, route_id, 'reassigned' FROM j WHERE nid IS NOT NULL AND oid IS NOT NULL AND na IS DISTINCT FROM oa
