-- Share of each bike type in each month's rides.
WITH d AS (SELECT DISTINCT * FROM bike_trips WHERE rideable_type IS NOT NULL),
c AS (SELECT yyyymm, rideable_type, count(*) AS rides FROM d GROUP BY 1, 2)
SELECT yyyymm, rideable_type, rides, rides / sum(rides) OVER (PARTITION BY yyyymm) AS share FROM c
