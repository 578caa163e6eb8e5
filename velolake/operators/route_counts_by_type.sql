-- Distinct routes per snapshot, agency and route type.
SELECT gtfs_snapshot_date, agency_id, route_type, count(DISTINCT route_id) AS routes FROM route_history GROUP BY 1, 2, 3
