-- The ticks of the GPS feed that have a finite speed.
SELECT device_id, ts, max(speed) AS speed
FROM gps_data
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND isfinite(speed)
GROUP BY device_id, ts
