WITH visits AS (
    SELECT device_id, ts, floor(20 * latitude)::INTEGER AS cell_lat,
           floor(20 * longitude)::INTEGER AS cell_lon
    FROM {{fixes}}
    QUALIFY [cell_lat, cell_lon] IS DISTINCT FROM
            lag([cell_lat, cell_lon]) OVER (PARTITION BY device_id ORDER BY ts)
), moves AS (
    SELECT lag(cell_lat) OVER device AS from_lat, lag(cell_lon) OVER device AS from_lon,
           cell_lat, cell_lon, (epoch_us(ts) - epoch_us(lag(ts) OVER device)) / 1e6 AS duration
    FROM visits
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
SELECT from_lat, from_lon, cell_lat, cell_lon, avg(duration) AS cost
FROM moves
WHERE abs(cell_lat - from_lat) <= 1 AND abs(cell_lon - from_lon) <= 1 AND duration <= 1800
GROUP BY ALL
