-- Trips, train trips and mean duration per pickup hour over distinct trip ids.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips, count(trip_duration) AS train_trips,
  avg(trip_duration) AS mean_duration
FROM d GROUP BY 1
