WITH rules(feed, column_name, low, high) AS (
    VALUES ('vehicle_data', 'speed', 10, 40), ('gps_data', 'speed', 10, 40),
           ('weather_data', 'temperature', -4, 26), ('weather_data', 'humidity', 0, 100),
           ('weather_data', 'precipitation', 0, 25), ('weather_data', 'wind_speed', 0, 20),
           ('weather_data', 'air_quality_index', 0, 500)
), cells(source, name, value) AS (
    SELECT 'vehicle_data', 'speed', speed FROM vehicle_data
    UNION ALL SELECT 'gps_data', 'speed', speed FROM gps_data
    UNION ALL SELECT 'weather_data', name, value FROM weather_data UNPIVOT INCLUDE NULLS (
        value FOR name IN (temperature, humidity, precipitation, wind_speed, air_quality_index)
    )
)
SELECT feed, column_name,
       count(*) FILTER (value BETWEEN low AND high) AS valid_rows,
       count(name) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (isnan(value)) AS nan_rows,
       count(*) FILTER (value < low) AS low_rows,
       count(*) FILTER (value > high AND NOT isnan(value)) AS high_rows
FROM rules LEFT JOIN cells ON source = feed AND name = column_name
GROUP BY feed, column_name
