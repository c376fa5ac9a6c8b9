WITH incidents AS (
    SELECT incident_id, device_id, min(ts) AS incident_ts
    FROM {{real_reports}}
    WHERE incident_id IS NOT NULL AND device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT incident_id, incidents.device_id, incident_ts,
       count(*) FILTER (ts < incident_ts) AS ticks_before,
       avg(speed) FILTER (ts < incident_ts) AS mean_speed_before,
       count(*) FILTER (ts >= incident_ts) AS ticks_after,
       avg(speed) FILTER (ts >= incident_ts) AS mean_speed_after
FROM incidents
LEFT JOIN {{gps_speeds}} AS ticks
    ON ticks.device_id = incidents.device_id
   AND abs(epoch_us(ts) - epoch_us(incident_ts)) <= 600000000
GROUP BY ALL
