-- Ride ids whose distinct rows differ.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE ride_id IS NOT NULL)
SELECT ride_id, count(*) AS versions, count(DISTINCT yyyymm) AS months FROM d GROUP BY ride_id HAVING count(*) > 1
