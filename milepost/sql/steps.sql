-- Each fix with the time and distance from its device's previous one.
SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS step_km
FROM (
    SELECT *,
           (epoch_us(ts) - epoch_us(lag(ts) OVER device)) / 1e6 AS step_seconds,
           pow(sin(radians(latitude - lag(latitude) OVER device) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER device))
             * pow(sin(radians(longitude - lag(longitude) OVER device) / 2), 2) AS haversine
    FROM {{fixes}}
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
