SELECT weather_condition, count(*) AS ticks, avg(speed) AS mean_speed,
       count(reported) AS incident_ticks, incident_ticks / ticks AS incident_rate
FROM {{vehicle_speeds}}
JOIN (
    SELECT device_id, ts, max(weather_condition) AS weather_condition FROM weather_data GROUP BY ALL
) USING (device_id, ts)
LEFT JOIN (SELECT DISTINCT device_id, ts, true AS reported FROM {{real_reports}})
    USING (device_id, ts)
WHERE weather_condition IS NOT NULL
GROUP BY weather_condition
