SELECT topic, count(id) AS delivered, count(feed) - count(id) AS skipped,
       (SELECT count(*) FROM {{all_records}} stored WHERE stored.feed = topic) - count(feed) AS withheld
FROM unnest(['vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data']) t(topic)
LEFT JOIN {{take_until_arrival}} ON feed = topic
GROUP BY topic
