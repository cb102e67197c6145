-- Route rows of all route files, repeats kept.
SELECT id, total_distance, total_travel_time, number_of_steps FROM taxi_routes
