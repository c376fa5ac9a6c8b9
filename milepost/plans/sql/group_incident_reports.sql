WITH RECURSIVE incidents AS {{incident_places}}, links AS MATERIALIZED (
    SELECT a.incident_id AS source, b.incident_id AS target
    FROM incidents AS a
    JOIN incidents AS b ON b.ts BETWEEN a.ts - INTERVAL 2 MINUTE AND a.ts + INTERVAL 2 MINUTE
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) <= 1
), reached(incident_id, source) AS (
    SELECT source, target FROM links
    UNION
    SELECT incident_id, target FROM reached JOIN links USING (source)
)
SELECT incident_id, min(source) AS event_id, count(*) AS event_size
FROM reached
GROUP BY incident_id
