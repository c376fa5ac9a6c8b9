SELECT vehicle_type, count(*) AS readings, count(DISTINCT device_id) AS devices,
       avg(speed) AS mean_speed, stddev_samp(speed) AS stddev_speed,
       quantile_cont(speed, 0.5) AS p50_speed, quantile_cont(speed, 0.85) AS p85_speed,
       quantile_cont(speed, 0.95) AS p95_speed
FROM (SELECT DISTINCT * FROM gps_data WHERE isfinite(speed))
GROUP BY vehicle_type
