-- What the speed model is fitted to.
SELECT DISTINCT device_id, ts, speed, precipitation, temperature, wind_speed
FROM vehicle_data JOIN weather_data USING (device_id, ts)
WHERE speed BETWEEN 10 AND 40 AND precipitation BETWEEN 0 AND 25
  AND temperature BETWEEN -4 AND 26 AND wind_speed BETWEEN 0 AND 20
