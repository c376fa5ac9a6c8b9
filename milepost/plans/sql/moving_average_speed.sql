SELECT device_id, ts, speed,
       avg(speed) OVER (PARTITION BY device_id ORDER BY ts ROWS 4 PRECEDING) AS mean_5_ticks,
       avg(speed) OVER recent AS mean_5_minutes,
       count(*) OVER recent AS ticks_5_minutes
FROM {{gps_speeds}}
WINDOW recent AS (PARTITION BY device_id ORDER BY epoch_us(ts) RANGE 300000000 PRECEDING)
