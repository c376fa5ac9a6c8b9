SELECT make, model, count(*) AS readings, count(DISTINCT device_id) AS devices,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT * FROM gps_data) LEFT JOIN {{current_vehicles}} USING (device_id)
WHERE isfinite(speed)
GROUP BY make, model
