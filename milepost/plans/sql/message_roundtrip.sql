SELECT * FROM weather_data WHERE id IS NOT NULL
