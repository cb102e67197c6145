-- RMSLE of a distance-based duration guess on a seeded 80/20 split of train trips.
WITH t AS (
  SELECT CASE WHEN CAST(('0x' || substr(md5('1001:' || id), 1, 8)) AS UBIGINT) % 5 = 0 THEN 'holdout' ELSE 'fit' END AS part,
    1000 * 2 * 6371 * asin(sqrt(least(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2), 1.0))) / 5 + 120 AS pred, trip_duration
  FROM taxi_trips WHERE trip_duration IS NOT NULL
)
SELECT part, count(*) AS trips, sqrt(avg(pow(ln(pred + 1) - ln(trip_duration + 1), 2))) AS rmsle FROM t GROUP BY part
