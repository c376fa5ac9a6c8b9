SELECT * FROM weather_data SEMI JOIN {{real_reports}} USING (device_id, ts)
