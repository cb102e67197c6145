-- One row per distinct trip id with all trip columns.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM taxi_trips) WHERE rn = 1
