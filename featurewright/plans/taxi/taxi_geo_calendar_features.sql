-- Distances, bearing, midpoint and pickup calendar parts per trip.
SELECT id,
  2 * 6371 * asin(sqrt(least(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2), 1.0))) AS haversine_distance,
  2 * 6371 * asin(sqrt(least(pow(sin((radians(pickup_latitude) - radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * cos(radians(pickup_latitude)) * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2), 1.0))) + 2 * 6371 * asin(sqrt(least(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin((radians(pickup_longitude) - radians(pickup_longitude)) / 2), 2), 1.0))) AS manhattan_distance,
  degrees(atan2(sin(radians(dropoff_longitude) - radians(pickup_longitude)) * cos(radians(dropoff_latitude)), cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude)) - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * cos(radians(dropoff_longitude) - radians(pickup_longitude)))) AS bearing_traveled,
  (pickup_latitude + dropoff_latitude) / 2 AS center_latitude,
  (pickup_longitude + dropoff_longitude) / 2 AS center_longitude,
  CAST(pickup_datetime AS DATE) AS pickup_date,
  CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(week(pickup_datetime) AS INTEGER) AS weekofYear,
  CAST(day(pickup_datetime) AS INTEGER) AS dayofMonth, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS dayofWeek,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour, store_and_fwd_flag = 'Y' AS store_and_fwd
FROM taxi_trips
