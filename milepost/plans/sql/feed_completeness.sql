SELECT device_id, timezone('UTC', ts)::DATE AS event_date, count(*) AS ticks,
       count(*) FILTER (list_contains(feeds, 'vehicle_data')) AS vehicle_ticks,
       count(*) FILTER (list_contains(feeds, 'gps_data')) AS gps_ticks,
       count(*) FILTER (list_contains(feeds, 'traffic_data')) AS traffic_ticks,
       count(*) FILTER (list_contains(feeds, 'weather_data')) AS weather_ticks,
       count(*) FILTER (list_contains(feeds, 'emergency_data')) AS emergency_ticks,
       count(*) FILTER (len(feeds) = 5) AS complete_ticks
FROM (SELECT device_id, ts, list(DISTINCT feed) AS feeds FROM {{all_records}} GROUP BY ALL)
WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
