-- The columns that the five feeds share.
SELECT 'vehicle_data' AS feed, id, device_id, ts FROM vehicle_data
UNION ALL SELECT 'gps_data', id, device_id, ts FROM gps_data
UNION ALL SELECT 'traffic_data', id, device_id, ts FROM traffic_data
UNION ALL SELECT 'weather_data', id, device_id, ts FROM weather_data
UNION ALL SELECT 'emergency_data', id, device_id, ts FROM emergency_data
