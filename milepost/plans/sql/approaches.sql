-- What the arrival time model learns from and predicts.
SELECT device_id, ts, latitude, longitude,
       min(ts) FILTER (inside) OVER (PARTITION BY device_id, journey) AS arrived_ts,
       (epoch_us(arrived_ts) - epoch_us(ts)) / 1e6 AS actual_seconds
FROM {{journey_fixes}}
QUALIFY ts < arrived_ts
