-- The greatest combination of a tick's records is that of each feed's greatest record.
SELECT device_id, ts, vehicle.location, vehicle.speed AS vehicle_speed, gps.speed AS gps_speed,
       vehicle_type, camera_id, temperature, weather_condition, incident_type, incident_status,
       severity
FROM vehicle_data AS vehicle
JOIN gps_data AS gps USING (device_id, ts)
JOIN traffic_data USING (device_id, ts)
JOIN weather_data USING (device_id, ts)
JOIN emergency_data USING (device_id, ts)
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY vehicle.location DESC NULLS LAST, vehicle_speed DESC NULLS LAST,
             gps_speed DESC NULLS LAST, vehicle_type DESC NULLS LAST, camera_id DESC NULLS LAST,
             temperature DESC NULLS LAST, weather_condition DESC NULLS LAST,
             incident_type DESC NULLS LAST, incident_status DESC NULLS LAST,
             severity DESC NULLS LAST
) = 1
