WITH RECURSIVE cells AS (
    SELECT floor(100 * latitude)::INTEGER AS lat, floor(100 * longitude)::INTEGER AS lon,
           count(*) AS n
    FROM {{incident_places}}
    GROUP BY ALL
), dense AS MATERIALIZED (
    SELECT * FROM cells WHERE n >= (SELECT avg(n) FROM cells)
), reached(cell_lat, cell_lon, incidents, lat, lon, n) AS (
    SELECT lat, lon, n, lat, lon, n FROM dense
    UNION
    SELECT cell_lat, cell_lon, incidents, dense.*
    FROM reached
    JOIN dense ON abs(dense.lat - reached.lat) <= 1 AND abs(dense.lon - reached.lon) <= 1
)
SELECT cell_lat, cell_lon, incidents, min([lat, lon])[1] AS hotspot_lat,
       min([lat, lon])[2] AS hotspot_lon, sum(n)::BIGINT AS hotspot_incidents
FROM reached
GROUP BY cell_lat, cell_lon, incidents
