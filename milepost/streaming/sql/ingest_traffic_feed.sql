SELECT id, device_id, ts, camera_id, location, snapshot
FROM {{decoded_messages}}
WHERE topic = 'traffic_data'
