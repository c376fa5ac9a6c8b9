SELECT event_date, event_hour, count(*) AS readings,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity,
       avg(precipitation) FILTER (isfinite(precipitation)) AS mean_precipitation,
       max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind_speed,
       avg(air_quality_index) FILTER (isfinite(air_quality_index)) AS mean_air_quality
FROM (
    SELECT DISTINCT *, timezone('UTC', ts)::DATE AS event_date,
           hour(timezone('UTC', ts))::INTEGER AS event_hour
    FROM weather_data
    WHERE ts IS NOT NULL
)
GROUP BY ROLLUP (event_date, event_hour)
HAVING readings > 0
