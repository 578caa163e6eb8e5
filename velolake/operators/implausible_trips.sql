-- Suspicious rows per month and issue, repeats counted.
WITH f AS (
  SELECT yyyymm,
    start_time IS NOT NULL AND end_time IS NOT NULL AND end_time < start_time AS end_before_start,
    start_time IS NOT NULL AND end_time IS NOT NULL AND (epoch_us(end_time) - epoch_us(start_time)) / 1e6 > 86400 AS over_24h,
    end_time IS NULL AS missing_end,
    end_station_id IS NULL AS missing_end_station,
    start_time IS NOT NULL AND strftime(start_time, '%Y%m') <> yyyymm AS outside_month,
    coalesce(start_lat < -90 OR start_lat > 90, false) OR coalesce(end_lat < -90 OR end_lat > 90, false)
      OR coalesce(start_lng < -180 OR start_lng > 180, false) OR coalesce(end_lng < -180 OR end_lng > 180, false)
      OR coalesce(start_lat = 0 AND start_lng = 0, false) OR coalesce(end_lat = 0 AND end_lng = 0, false) AS bad_coordinate
  FROM bike_trips),
u AS (
  SELECT yyyymm, 'end_before_start' AS issue, count(*) FILTER (WHERE end_before_start) AS rows FROM f GROUP BY 1
  UNION ALL SELECT yyyymm, 'over_24h', count(*) FILTER (WHERE over_24h) FROM f GROUP BY 1
  UNION ALL SELECT yyyymm, 'missing_end', count(*) FILTER (WHERE missing_end) FROM f GROUP BY 1
  UNION ALL SELECT yyyymm, 'missing_end_station', count(*) FILTER (WHERE missing_end_station) FROM f GROUP BY 1
  UNION ALL SELECT yyyymm, 'outside_month', count(*) FILTER (WHERE outside_month) FROM f GROUP BY 1
  UNION ALL SELECT yyyymm, 'bad_coordinate', count(*) FILTER (WHERE bad_coordinate) FROM f GROUP BY 1)
SELECT yyyymm, issue, rows FROM u WHERE rows > 0
