SELECT id, device_id, ts, location, speed, direction, make, model, model_year, fuel_type
FROM {{decoded_messages}}
WHERE topic = 'vehicle_data'
