-- What the incident risk model learns from and scores.
SELECT device_id, ts, max(precipitation) AS precipitation, count(reported) > 0 AS had_incident
FROM weather_data
SEMI JOIN vehicle_data USING (device_id, ts)
LEFT JOIN (SELECT device_id, ts, true AS reported FROM {{real_reports}}) USING (device_id, ts)
WHERE precipitation BETWEEN 0 AND 25
GROUP BY device_id, ts
