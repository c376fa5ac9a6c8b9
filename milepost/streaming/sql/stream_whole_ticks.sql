WITH records AS (
    SELECT * FROM {{whole_records}} WHERE device_id IS NOT NULL AND ts IS NOT NULL
), ticks AS (
    SELECT device_id, ts, count(DISTINCT feed)::INTEGER AS feeds,
           last(struct_pack(location, vehicle_speed := speed)
                ORDER BY location NULLS FIRST, speed NULLS FIRST)
               FILTER (feed = 'vehicle_data') AS vehicle,
           last(struct_pack(gps_speed := speed, vehicle_type)
                ORDER BY speed NULLS FIRST, vehicle_type NULLS FIRST)
               FILTER (feed = 'gps_data') AS gps,
           max(camera_id) AS camera_id,
           last(struct_pack(temperature, weather_condition)
                ORDER BY temperature NULLS FIRST, weather_condition NULLS FIRST)
               FILTER (feed = 'weather_data') AS weather,
           last(struct_pack(incident_type, incident_status, severity)
                ORDER BY incident_type NULLS FIRST, incident_status NULLS FIRST,
                         severity NULLS FIRST)
               FILTER (feed = 'emergency_data') AS emergency
    FROM records
    GROUP BY device_id, ts
)
SELECT device_id, ts, feeds, vehicle.*, gps.*, camera_id, weather.*, emergency.*
FROM ticks
WHERE ts + INTERVAL 2 MINUTE <= (
    SELECT date_trunc('millisecond', min(newest))
    FROM (SELECT max(ts) AS newest FROM records GROUP BY feed)
    HAVING count(*) = 5
)
