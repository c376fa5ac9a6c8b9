SELECT topic AS feed, id, device_id, ts,
       CASE WHEN topic <> 'gps_data' THEN location END AS location
FROM {{decoded_messages}}
WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')
