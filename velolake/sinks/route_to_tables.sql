-- Destination table and mode of each published feed object; the last fallback object wins.
WITH f AS (
  SELECT path, updated, CAST(regexp_extract(path, '(?:^|/)gtfs_snapshot_date=(\d{4}-\d{2}-\d{2})(?:/|$)', 1) AS DATE)
           AS gtfs_snapshot_date,
         regexp_extract(path, '[^/]*$') AS base
  FROM lake_objects WHERE regexp_matches(path, '(?:^|/)gtfs_snapshot_date=\d{4}-\d{2}-\d{2}(?:/|$)')),
r AS (SELECT *, CASE WHEN starts_with(base, 'mbta_stops') THEN 'mbta_stops'
                     WHEN starts_with(base, 'mbta_routes') THEN 'mbta_routes' ELSE 'mbta_misc' END AS table_name,
                CASE WHEN starts_with(base, 'mbta_stops') OR starts_with(base, 'mbta_routes') THEN 'append'
                     ELSE 'overwrite' END AS mode
      FROM f),
last AS (SELECT path FROM r WHERE mode = 'overwrite' ORDER BY updated DESC, path DESC LIMIT 1)
SELECT path, gtfs_snapshot_date, table_name, mode, mode = 'append' OR path IN (SELECT path FROM last) AS effective FROM r
