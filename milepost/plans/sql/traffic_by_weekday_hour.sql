SELECT camera_id, isodow(utc)::INTEGER AS iso_weekday, hour(utc)::INTEGER AS event_hour,
       count(*) AS sightings, count(DISTINCT device_id) AS devices,
       count(DISTINCT utc::DATE) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY camera_id) AS camera_share
FROM (SELECT DISTINCT camera_id, device_id, timezone('UTC', ts) AS utc FROM traffic_data)
WHERE camera_id IS NOT NULL AND device_id IS NOT NULL AND utc IS NOT NULL
GROUP BY camera_id, iso_weekday, event_hour
