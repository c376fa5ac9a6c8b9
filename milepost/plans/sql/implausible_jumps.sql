SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS previous_ts, step_km,
       step_km / step_seconds * 3600 AS implied_kmh
FROM {{steps}}
QUALIFY step_km > 0.2 AND implied_kmh > 250
