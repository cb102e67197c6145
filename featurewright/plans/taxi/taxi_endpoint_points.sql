-- Pickup and drop-off points of train trips, stacked.
SELECT id, 'pickup' AS "end", pickup_latitude AS latitude, pickup_longitude AS longitude FROM taxi_trips WHERE trip_duration IS NOT NULL
UNION ALL
SELECT id, 'dropoff', dropoff_latitude, dropoff_longitude FROM taxi_trips WHERE trip_duration IS NOT NULL
