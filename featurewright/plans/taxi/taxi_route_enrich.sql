-- Route data attached to every trip by id; trips without a route kept once.
SELECT t.id, t.pickup_datetime, t.trip_duration, r.total_distance, r.total_travel_time, r.number_of_steps
FROM taxi_trips t LEFT JOIN taxi_routes r ON t.id = r.id
