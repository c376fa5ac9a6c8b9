SELECT id, device_id, ts, location, temperature, humidity, weather_condition, precipitation,
       wind_speed, air_quality_index
FROM {{decoded_messages}}
WHERE topic = 'weather_data'
