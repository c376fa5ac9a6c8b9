SELECT device_id, ts, waypoint_no, distance_km
FROM {{fixes}} JOIN {{nearest_waypoints}} USING (latitude, longitude)
