-- Mean haversine speed per pickup cell with at least 100 train trips.
SELECT round_even(pickup_latitude * 1000, 0) / 1000 AS lat_bin, round_even(pickup_longitude * 1000, 0) / 1000 AS long_bin,
  count(*) AS trips,
  avg(CASE WHEN trip_duration = 0 THEN NULL ELSE 1000 * 2 * 6371 * asin(sqrt(least(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2), 1.0))) / trip_duration END) AS avg_speed_h
FROM taxi_trips WHERE trip_duration IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 100
