WITH incidents AS {{incident_places}}, sightings AS (
    SELECT DISTINCT incident_id, device_id, v.ts AS seen_ts
    FROM incidents AS i
    JOIN (SELECT * FROM vehicle_data JOIN {{coordinates}} USING (location) WHERE is_valid) AS v
        ON v.ts BETWEEN i.ts - INTERVAL 5 MINUTE AND i.ts + INTERVAL 5 MINUTE
    WHERE device_id IS NOT NULL AND 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(v.latitude - i.latitude) / 2), 2)
        + cos(radians(i.latitude)) * cos(radians(v.latitude))
          * pow(sin(radians(v.longitude - i.longitude) / 2), 2)
    ))) <= 1
)
SELECT incident_id, ts AS incident_ts, count(DISTINCT device_id) AS devices, count(seen_ts) AS ticks
FROM incidents LEFT JOIN sightings USING (incident_id)
GROUP BY ALL
