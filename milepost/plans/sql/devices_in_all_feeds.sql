SELECT device_id FROM vehicle_data WHERE device_id IS NOT NULL
INTERSECT SELECT device_id FROM gps_data
INTERSECT SELECT device_id FROM traffic_data
INTERSECT SELECT device_id FROM weather_data
INTERSECT SELECT device_id FROM emergency_data
