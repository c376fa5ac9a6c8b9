SELECT weather_condition, count(*) AS readings, count(DISTINCT device_id) AS devices,
       max(ts) AS last_ts,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity
FROM {{ingest_weather_feed}}
GROUP BY weather_condition
