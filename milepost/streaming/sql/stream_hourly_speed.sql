SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       vehicle_type, count(*) AS readings,
       avg(speed) FILTER (isfinite(speed)) AS mean_speed,
       max(speed) FILTER (isfinite(speed)) AS max_speed
FROM gps_data
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM gps_data)
GROUP BY ALL
