-- Every row of the five feeds, with the columns of all of them.
SELECT 'vehicle_data' AS feed, * FROM vehicle_data
UNION ALL BY NAME SELECT 'gps_data' AS feed, * FROM gps_data
UNION ALL BY NAME SELECT 'traffic_data' AS feed, * FROM traffic_data
UNION ALL BY NAME SELECT 'weather_data' AS feed, * FROM weather_data
UNION ALL BY NAME SELECT 'emergency_data' AS feed, * FROM emergency_data
