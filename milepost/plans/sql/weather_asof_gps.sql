WITH weather AS (
    SELECT * FROM weather_data
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts
        ORDER BY temperature DESC NULLS LAST, precipitation DESC NULLS LAST,
                 weather_condition DESC NULLS LAST
    ) = 1
)
SELECT gps.id, gps.device_id, gps.ts, weather.ts AS weather_ts, temperature, precipitation,
       weather_condition
FROM gps_data AS gps
ASOF LEFT JOIN weather ON gps.device_id = weather.device_id AND gps.ts >= weather.ts
