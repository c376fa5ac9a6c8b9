SELECT id, device_id, ts, speed, make, model, model_year, fuel_type
FROM gps_data LEFT JOIN {{current_vehicles}} USING (device_id)
WHERE isfinite(speed) AND speed > 40
