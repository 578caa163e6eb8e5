-- Data files, bytes, commit marker and last update per published partition.
WITH t AS (
  SELECT regexp_extract(path, '^((?:.*?/)?(yyyymm|gtfs_snapshot_date)=([^/]*))(?:/|$)', 1) AS partition_path,
         regexp_extract(path, '^((?:.*?/)?(yyyymm|gtfs_snapshot_date)=([^/]*))(?:/|$)', 2) AS partition_key,
         regexp_extract(path, '^((?:.*?/)?(yyyymm|gtfs_snapshot_date)=([^/]*))(?:/|$)', 3) AS partition_value,
         size, updated, regexp_extract(path, '[^/]*$') AS base
  FROM lake_objects WHERE regexp_matches(path, '^((?:.*?/)?(yyyymm|gtfs_snapshot_date)=([^/]*))(?:/|$)'))
SELECT partition_path, partition_key, partition_value,
       count(*) FILTER (WHERE NOT (starts_with(base, '_') OR starts_with(base, '.'))) AS data_files,
       CAST(coalesce(sum(size) FILTER (WHERE NOT (starts_with(base, '_') OR starts_with(base, '.'))), 0) AS BIGINT) AS data_bytes,
       bool_or(base = '_SUCCESS') AS committed, max(updated) AS last_updated
FROM t GROUP BY 1, 2, 3
