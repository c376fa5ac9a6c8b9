SELECT *, (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS gap_seconds,
       if(gap_seconds < 30, 'short', 'long') AS gap_kind
FROM (
    SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS previous_ts
    FROM (SELECT DISTINCT device_id, ts FROM vehicle_data)
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
)
WHERE gap_seconds NOT BETWEEN 30 AND 60
