SELECT id, device_id, ts, speed, direction, vehicle_type
FROM {{decoded_messages}}
WHERE topic = 'gps_data'
