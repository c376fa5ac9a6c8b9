-- What the weather regimes are found in.
SELECT device_id, ts, temperature, humidity, precipitation, wind_speed
FROM weather_data
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND temperature BETWEEN -4 AND 26
  AND humidity BETWEEN 0 AND 100 AND precipitation BETWEEN 0 AND 25 AND wind_speed BETWEEN 0 AND 20
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY temperature DESC, humidity DESC, precipitation DESC, wind_speed DESC
) = 1
