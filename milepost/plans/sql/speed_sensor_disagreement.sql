SELECT device_id, count(*) AS paired_ticks,
       avg(abs(vehicle.speed - gps.speed)) AS mean_abs_diff,
       max(abs(vehicle.speed - gps.speed)) AS max_abs_diff,
       sum(gps.speed) / nullif(sum(vehicle.speed), 0) AS gps_ratio
FROM {{vehicle_speeds}} AS vehicle JOIN {{gps_speeds}} AS gps USING (device_id, ts)
GROUP BY device_id
