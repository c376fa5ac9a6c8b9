WITH RECURSIVE moves AS MATERIALIZED {{cell_moves}},
best(cell_lat, cell_lon, travel_seconds) USING KEY (cell_lat, cell_lon) AS (
    SELECT floor(20 * 52.4862)::INTEGER, floor(20 * -1.8904)::INTEGER, 0::DOUBLE
    UNION ALL
    SELECT from_lat, from_lon, min(best.travel_seconds + cost)
    FROM best JOIN moves USING (cell_lat, cell_lon)
    LEFT JOIN recurring.best AS known ON known.cell_lat = from_lat AND known.cell_lon = from_lon
    WHERE best.travel_seconds + cost < coalesce(known.travel_seconds, 'infinity')
    GROUP BY from_lat, from_lon
)
SELECT * FROM best
