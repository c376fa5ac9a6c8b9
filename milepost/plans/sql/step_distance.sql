SELECT device_id, ts, step_km, step_seconds,
       coalesce(sum(step_km) OVER (PARTITION BY device_id ORDER BY ts), 0) AS total_km
FROM {{steps}}
