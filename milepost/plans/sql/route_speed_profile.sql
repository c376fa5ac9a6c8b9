WITH readings AS (
    SELECT waypoint_no, device_id, speed
    FROM (SELECT DISTINCT * FROM vehicle_data)
    JOIN {{coordinates}} USING (location)
    JOIN {{nearest_waypoints}} USING (latitude, longitude)
    WHERE isfinite(speed) AND distance_km <= 2
)
SELECT waypoint_no, latitude, longitude, count(speed) AS readings,
       count(DISTINCT device_id) AS devices, avg(speed) AS mean_speed, median(speed) AS median_speed
FROM {{waypoints}} LEFT JOIN readings USING (waypoint_no)
GROUP BY ALL
