WITH used AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTE AS starts
    FROM vehicle_data
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts) AS session_no
    FROM used
)
SELECT device_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS readings, max(speed) FILTER (isfinite(speed)) AS max_speed
FROM numbered
GROUP BY device_id, session_no
HAVING session_end + INTERVAL 2 MINUTE <= (SELECT date_trunc('millisecond', max(ts)) FROM used)
